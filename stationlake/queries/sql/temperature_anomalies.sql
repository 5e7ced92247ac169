with normals as (
    select station_id, month, avg(tavg) as normal
    from ${monthly_means}
    where year between 1991 and 2020
    group by all
    having count(tavg) >= 10
)
select station_id, year, month, tavg, normal, tavg - normal as anomaly
from ${monthly_means} join normals using (station_id, month)
where tavg is not null
