select year, count(*) as n_readings, count(distinct station_id) as n_stations from readings group by year
