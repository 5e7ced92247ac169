with months as (
    select country, year + (month = 12)::int as season_year, tavg,
           case when latitude >= 0 then month else (month + 5) % 12 + 1 end as northern_month
    from ${monthly_means} join ${station_dimension} using (station_id)
    where tavg is not null and latitude between -90 and 90
)
select country, season_year,
       avg(tavg) filter (northern_month in (12, 1, 2)) as winter,
       avg(tavg) filter (northern_month in (3, 4, 5)) as spring,
       avg(tavg) filter (northern_month in (6, 7, 8)) as summer,
       avg(tavg) filter (northern_month in (9, 10, 11)) as autumn,
       count(*) as n_values
from months
group by all
