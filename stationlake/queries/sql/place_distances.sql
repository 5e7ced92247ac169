select place_id, (row_number() over (partition by place_id order by distance_km, station_id))::int as rank,
       station_id, distance_km
from (
    select place_id, station_id, round(2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
           ))), 9) as distance_km
    from places a, ${located_stations} b
    where a.latitude between -90 and 90 and a.longitude between -180 and 180
)
