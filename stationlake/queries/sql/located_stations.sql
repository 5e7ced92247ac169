select * from ${station_dimension} where latitude between -90 and 90 and longitude between -180 and 180
