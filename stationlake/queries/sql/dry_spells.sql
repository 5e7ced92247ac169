with usual as (
    select station_id, month, median(amount::decimal(30, 5)) as usual
    from ${monthly_extremes}
    group by all
    having count(amount) >= 10
),
dry as (
    select *, number - row_number() over (partition by station_id order by number) as spell
    from ${monthly_extremes} join usual using (station_id, month)
    where amount + amount::decimal(30, 5) < usual
)
select station_id, min(first_day) as first_month, max(first_day) as last_month, count(*)::int as n_months,
       sum(usual - amount)::double as deficit
from dry
group by station_id, spell
having count(*) >= 3
