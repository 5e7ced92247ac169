select year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun, station_id from ${accepted_lines}
