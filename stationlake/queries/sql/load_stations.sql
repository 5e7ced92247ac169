select columns(*)::varchar
from ${clean_station_rows}
where coalesce(length(columns(*)::varchar), 0) <= 256
