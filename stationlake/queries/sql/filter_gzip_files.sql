select object_key, file_name from ${list_raw_files} where is_gz
