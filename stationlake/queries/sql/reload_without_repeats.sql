select year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun, nullif(trim(station_id), '') as station_id
from ${deduplicate_readings}
