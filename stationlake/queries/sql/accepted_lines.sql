select * from ${typed_lines} where file_name in (select file_name from ${file_width_report} where accepted)
