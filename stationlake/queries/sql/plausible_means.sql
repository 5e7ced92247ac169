select station_id, year, month,
       avg(tavg) filter (tavg between -90 and 60) as tavg,
       avg(tmin) filter (tmin between -90 and 60) as tmin,
       avg(tmax) filter (tmax between -90 and 60) as tmax,
       avg(prcp) filter (prcp >= 0) as prcp
from ${valid_readings}
group by all
