with cells as (
    select unnest(['year', 'month', 'tavg', 'tmin', 'tmax', 'prcp', 'wspd', 'pres', 'tsun']) as column_name,
           unnest([year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun]) as value
    from readings
)
select column_name, count(value) as n_values, count(*) - count(value) as n_nulls, count(distinct value) as n_distinct,
       min(value)::double as min_value, max(value)::double as max_value, avg(value) as mean_value,
       stddev_samp(value) as sd_value
from cells
group by column_name
