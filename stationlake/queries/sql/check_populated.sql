select 'populated' as check_name, 'staging_readings' as table_name, count(*) as observed, count(*) >= 2 as passed
from readings
