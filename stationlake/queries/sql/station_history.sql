with states as (
    select *, json_array(english_name, country, region, latitude, longitude, elevation)::varchar as tracked
    from ${station_states}
),
changes as (
    select * from states
    qualify tracked is distinct from lag(tracked) over (partition by id order by published_at nulls first)
)
select id, (row_number() over in_order)::int as version, english_name, country, region, latitude, longitude, elevation,
       published_at as valid_from, lead(published_at) over in_order as valid_to
from changes
window in_order as (partition by id order by published_at nulls first)
