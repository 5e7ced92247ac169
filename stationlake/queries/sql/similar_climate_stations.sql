with distances as (
    select a.station_id, b.station_id as similar_id, round(list_distance(a.profile, b.profile), 9) as distance
    from ${temperature_profiles} a join ${temperature_profiles} b on a.station_id <> b.station_id
)
select station_id, (row_number() over (partition by station_id order by distance, similar_id))::int as rank,
       similar_id, distance
from distances
qualify rank <= 5
