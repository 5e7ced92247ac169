with delivered as (
    select distinct station_id, year, month, true as is_new
    from ${accepted_lines}
    where year between 1 and 9999 and month between 1 and 12
),
kept as (select distinct station_id, year, month, true as is_old from ${valid_readings})
select station_id, count(*) filter (is_old is null) as n_added, count(*) filter (is_new is null) as n_lost,
       count(*) filter (is_new and is_old) as n_kept
from delivered full join kept using (station_id, year, month)
group by all
