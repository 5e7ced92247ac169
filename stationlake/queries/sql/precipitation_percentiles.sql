select country, month, count(*) as n_values, quantile_cont(prcp, 0.1) as p10, quantile_cont(prcp, 0.5) as p50,
       quantile_cont(prcp, 0.9) as p90, quantile_cont(prcp, 0.99) as p99
from ${plausible_means} join ${station_dimension} using (station_id)
where prcp is not null
group by all
