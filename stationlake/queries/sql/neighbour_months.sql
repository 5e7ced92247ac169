with distances as (
    select a.station_id, b.station_id as neighbour_id, round(2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
           ))), 9) as distance_km
    from ${located_stations} a join ${located_stations} b on a.station_id <> b.station_id
),
pairs as (
    select * from distances
    where distance_km <= 100
    qualify row_number() over (partition by station_id order by distance_km, neighbour_id) <= 5
),
anomalies as (
    select station_id, year, month, tavg - avg(tavg) over (partition by station_id, month) as anomaly
    from ${monthly_means}
    where tavg is not null
)
select pairs.*, own.year, own.month, own.anomaly, other.anomaly as theirs
from pairs
join anomalies own using (station_id)
join anomalies other on other.station_id = neighbour_id and other.year = own.year and other.month = own.month
