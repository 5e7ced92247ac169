select station_id, list(tavg order by month) as profile
from (select station_id, month, avg(tavg) as tavg from ${plausible_means} where tavg is not null group by all)
group by station_id
having count(*) = 12
