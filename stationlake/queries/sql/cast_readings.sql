select file_name, line_no, year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun from ${typed_lines}
