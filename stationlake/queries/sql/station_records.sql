with cells as (
    select station_id, number, unnest(['hottest', 'coldest', 'wettest', 'windiest', 'sunniest']) as kind,
           unnest([tmax, tmin, prcp, wspd, tsun]) as record_value
    from ${valid_readings}
),
best as (
    select * from cells
    where record_value is not null
    qualify rank() over (partition by station_id, kind order by if(kind = 'coldest', record_value, -record_value)) = 1
)
select station_id, kind, record_value, min(number) // 12 as year, min(number) % 12 + 1 as month,
       count(distinct number)::int as n_months
from best
group by station_id, kind, record_value
