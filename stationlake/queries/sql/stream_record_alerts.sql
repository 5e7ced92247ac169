with history as (
    select station_id, year, month, unnest(['heat', 'cold', 'rain']) as kind, unnest([tmax, tmin, prcp]) as value
    from ${valid_readings}
),
records as (
    select station_id, month, kind, if(kind = 'cold', min(value), max(value)) as old_record
    from history
    where value is not null
    group by station_id, month, kind
    having count(distinct year) >= 10
),
incoming as (
    select *, unnest(['heat', 'cold', 'rain']) as kind, unnest([tmax, tmin, prcp]) as new_value
    from ${stream_deduplicate_updates}
    where route = 'accepted'
)
select update_id, kind, station_id, year, month, new_value, old_record
from incoming join records using (station_id, month, kind)
where if(kind = 'cold', new_value < old_record, new_value > old_record)
