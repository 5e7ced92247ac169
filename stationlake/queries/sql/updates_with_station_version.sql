select update_id, station_id, issued_at,
       case when id is null then 'none' when published_at is null then 'catalog' else 'document' end as origin,
       country, latitude, longitude, elevation
from reading_updates
left join ${station_states} on id = station_id and coalesce(published_at <= issued_at, true)
qualify row_number() over (partition by update_id order by published_at desc nulls last) = 1
