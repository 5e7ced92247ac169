with stations as (
    select id as station_id, max(record_no) as record_no
    from ${flat_records}
    where id is not null and start is not null and "end" is not null
    group by id
),
months as (select distinct station_id, make_date(year, month, 1) as day from ${valid_readings})
select station_id, (date_diff('month', first_day, last_day) + 1)::int as n_declared,
       (count(*) filter (day between date_trunc('month', first_day) and last_day))::int as n_inside,
       (count(day) - n_inside)::int as n_outside, n_inside / n_declared as completeness
from stations join ${coverage_periods} using (record_no) left join months using (station_id)
group by station_id, first_day, last_day
