select *, year * 12 + month - 1 as number
from readings
where station_id is not null and year between 1 and 9999 and month between 1 and 12
