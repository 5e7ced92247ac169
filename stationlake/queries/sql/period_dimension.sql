select year, month,
       case when year between 1 and 9999 and month between 1 and 12 then make_date(year, month, 1) end as month_start,
       quarter(month_start)::int as quarter, (year(month_start) // 10 * 10)::int as decade,
       count(*) as n_readings, count(distinct station_id) as n_stations
from readings
group by year, month
