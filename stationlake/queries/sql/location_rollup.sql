select case grouping(country, region) when 0 then 'region' when 1 then 'country' else 'world' end as area_level,
       country, region, year, count(*) as n_readings, count(distinct station_id) as n_stations, avg(tavg) as mean_tavg,
       min(tmin) as min_tmin, max(tmax) as max_tmax, sum(prcp) as total_prcp
from readings join ${station_dimension} using (station_id)
where year between 1 and 9999
group by rollup (country, region), rollup (year)
having count(*) > 0
