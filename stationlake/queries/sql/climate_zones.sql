with courses as (select station_id, month, avg(tavg) as tavg, avg(prcp) as prcp from ${plausible_means} group by all)
select station_id, round(avg(tavg), 9) as mean_tavg, round(min(tavg), 9) as coldest, round(max(tavg), 9) as warmest,
       round(sum(prcp), 9) as annual_prcp,
       case when annual_prcp < 140 + 20 * mean_tavg then 'arid' when coldest >= 18 then 'tropical'
            when warmest <= 10 then 'polar' when coldest > 0 then 'temperate' else 'cold' end as zone
from courses
group by station_id
having count(tavg) = 12 and count(prcp) = 12
