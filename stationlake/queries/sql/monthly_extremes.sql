select station_id, year, month, number, make_date(year, month, 1) as first_day,
       max(tavg) as tavg, min(tmin) as tmin, max(tmax) as tmax, max(prcp) filter (prcp >= 0) as amount
from ${valid_readings}
group by all
