with sources as (
    select *, 1 / greatest(distance_km, 1) ** 2 as weight from ${place_distances} where rank <= 4 and distance_km <= 50
)
select place_id, year, month, count(*)::int as n_stations,
       weighted_avg(tavg, weight) as tavg, weighted_avg(prcp, weight) as prcp
from sources join ${monthly_means} using (station_id)
where tavg is not null or prcp is not null
group by place_id, year, month
