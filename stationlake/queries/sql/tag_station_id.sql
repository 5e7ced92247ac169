select *, string_split(file_name, '.')[1] as station_id from reading_lines
