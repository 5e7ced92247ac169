with updates as (
    select *, json_array(station_id, year, month)::varchar as month_key,
           [tavg, tmin, tmax, prcp, wspd, pres, tsun]::varchar as measures,
           row_number() over (order by received_at, update_id) as arrival,
           row_number() over (order by issued_at, update_id) as issue
    from (select distinct * from reading_updates)
),
loaded as (
    select json_array(station_id, year, month)::varchar as month_key,
           list(distinct [tavg, tmin, tmax, prcp, wspd, pres, tsun]::varchar) as variants
    from readings
    group by all
),
applied as (
    select update_id, lag(update_id) over in_order as replaced_update_id, lag(measures) over in_order as replaced
    from updates u
    anti join updates e on e.month_key = u.month_key and e.arrival < u.arrival and e.issue > u.issue
    window in_order as (partition by month_key order by arrival)
)
select update_id, station_id, year, month,
       case when applied.update_id is null then 'stale'
            when replaced is null and variants is null then 'insert'
            when coalesce(replaced = measures, variants = [measures]) then 'unchanged' else 'update' end as action,
       replaced_update_id
from updates left join applied using (update_id) left join loaded using (month_key)
