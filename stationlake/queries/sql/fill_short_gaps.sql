with observed as (select station_id, number, tavg from ${monthly_means} where tavg is not null),
calendar as (select station_id, unnest(range(min(number), max(number) + 1))::int as number from observed group by 1)
select c.station_id, c.number // 12 as year, c.number % 12 + 1 as month,
       case when a.number = b.number then a.tavg
            when b.number - a.number <= 4
            then (a.tavg * (b.number - c.number) + b.tavg * (c.number - a.number)) / (b.number - a.number) end as tavg,
       case when a.number = b.number then 'observed' when b.number - a.number <= 4 then 'filled'
            else 'missing' end as origin
from calendar c
asof join observed a on a.station_id = c.station_id and a.number <= c.number
asof join observed b on b.station_id = c.station_id and b.number >= c.number
