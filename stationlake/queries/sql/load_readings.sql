select year, month, try_cast(columns('tavg|tmin|tmax|prcp|wspd|pres')::varchar as decimal(18, 4)), tsun,
       nullif(trim(station_id), '') as station_id
from ${clean_readings}
