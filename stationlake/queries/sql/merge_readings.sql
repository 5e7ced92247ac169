select *, null::bigint as update_id
from readings r
anti join reading_updates u on u.station_id is not distinct from r.station_id
                           and u.year is not distinct from r.year and u.month is not distinct from r.month
union all by name
select * exclude (issued_at) from ${stream_upsert_readings}
