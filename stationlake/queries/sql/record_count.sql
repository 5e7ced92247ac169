select count(*) as n_rows, count(distinct station_id) as n_stations,
       (select count(*) from (select distinct station_id, year, month from readings)) as n_keys
from readings
