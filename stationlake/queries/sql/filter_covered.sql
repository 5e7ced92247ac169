select * from ${flatten_stations} where start is not null and "end" is not null
