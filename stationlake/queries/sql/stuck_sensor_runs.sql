with steps as (
    select *, (lag(tavg) over in_order = tavg and lag(number) over in_order = number - 1) is not true as starts_run
    from ${monthly_extremes}
    window in_order as (partition by station_id order by number)
),
runs as (select *, sum(starts_run::int) over (partition by station_id order by number) as run from steps)
select station_id, min(first_day) as first_month, max(first_day) as last_month, count(*)::int as n_months, tavg
from runs
group by station_id, run, tavg
having count(*) >= 4
