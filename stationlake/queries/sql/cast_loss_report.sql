with cells as (
    select unnest(['year', 'month', 'tavg', 'tmin', 'tmax', 'prcp', 'wspd', 'pres', 'tsun']) as column_name,
           unnest(fields[1:9]) as text,
           unnest([year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun]) as value
    from ${accepted_lines}
)
select column_name, count(*) filter (coalesce(text, '') = '') as n_missing, count(value) as n_typed,
       count(*) filter (text <> '' and value is null) as n_lost
from cells
group by column_name
