with months as (select * from ${monthly_means}),
windows as (select station_id, year, month, number - unnest(range(12)) as member from months)
select w.station_id, w.year, w.month, count(tavg)::int as n_tavg, count(prcp)::int as n_prcp,
       case when n_tavg = 12 then avg(tavg) end as mean_tavg, case when n_prcp = 12 then sum(prcp) end as total_prcp
from windows w join months m on m.station_id = w.station_id and m.number = w.member
group by w.station_id, w.year, w.month
