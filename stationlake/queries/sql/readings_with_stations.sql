select * exclude (id) from readings join ${filter_covered} on id = station_id
