select 'populated' as check_name, 'staging_readings' as table_name, count(*) as observed, count(*) >= 2 as passed
from ${accepted_lines}
union all
select 'populated', 'staging_station', count(*), count(*) >= 2 from ${load_stations}
union all
select 'key_not_null', 'staging_station', count(*), count(*) <= 1 from ${load_stations} where id is null
