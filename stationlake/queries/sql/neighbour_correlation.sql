select station_id, neighbour_id, distance_km, count(*)::int as n_months,
       case when least(stddev(anomaly), stddev(theirs)) >= 0.000001 then corr(anomaly, theirs) end as correlation
from ${neighbour_months}
group by station_id, neighbour_id, distance_km
having count(*) >= 24
