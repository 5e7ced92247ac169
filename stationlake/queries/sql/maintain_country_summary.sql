select country, year, count(*) as n_readings, count(distinct station_id) as n_stations, avg(tavg) as mean_tavg,
       min(tmin) as min_tmin, max(tmax) as max_tmax, sum(prcp) as total_prcp
from ${merge_readings} join ${station_dimension} using (station_id)
group by country, year
