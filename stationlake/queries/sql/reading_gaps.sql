with calendar as (
    select station_id, unnest(range(min(number), max(number))) as number from ${valid_readings} group by station_id
),
absent as (
    select station_id, make_date(number // 12, number % 12 + 1, 1) as first_day,
           number - row_number() over (partition by station_id order by number) as gap
    from calendar anti join ${valid_readings} using (station_id, number)
)
select station_id, min(first_day) as first_month, max(first_day) as last_month, count(*)::int as n_months
from absent
group by station_id, gap
