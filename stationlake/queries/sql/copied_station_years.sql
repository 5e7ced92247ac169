with years as (
    select station_id, year, list(tavg order by month) as course
    from ${monthly_extremes}
    group by all
    having count(tavg) = 12 and count(distinct tavg) > 1
)
select station_id, year, count(*) over (partition by course) as group_size,
       first(station_id) over in_order as first_station_id, first(year) over in_order as first_year
from years
window in_order as (partition by course order by year, station_id)
qualify group_size > 1
