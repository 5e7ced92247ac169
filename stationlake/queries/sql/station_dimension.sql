select id as station_id, * exclude (record_no)
from ${flat_records}
where id is not null and start is not null and "end" is not null
qualify record_no = max(record_no) over (partition by id)
