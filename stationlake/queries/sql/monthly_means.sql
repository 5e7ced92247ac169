select station_id, year, month, number, avg(tavg) as tavg, avg(tmin) as tmin, avg(tmax) as tmax, avg(prcp) as prcp,
       avg(wspd) as wspd, avg(pres) as pres, avg(tsun) as tsun
from ${valid_readings}
group by all
