select 'key_not_null' as check_name, 'staging_station' as table_name, count(*) as observed, count(*) <= 1 as passed
from ${filter_covered}
where id is null
