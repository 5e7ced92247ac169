select year, count(*) as n_readings, count(distinct station_id) as n_stations from ${clean_readings} group by year
