select * exclude (record_no) from ${flat_records}
