select * exclude (id) from readings left join ${filter_covered} on id = station_id
