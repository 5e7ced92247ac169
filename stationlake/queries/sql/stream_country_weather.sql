select country, year, month, count(*) as n_stations, avg(tavg) as mean_tavg, sum(prcp) as total_prcp
from ${stream_upsert_readings} join ${station_dimension} using (station_id)
where year between 1 and 9999 and month between 1 and 12
group by all
