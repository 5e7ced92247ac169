select object_key, string_split(object_key, '/')[-1] as file_name, octet_length(content) as n_bytes, modified_at,
       suffix(object_key, '.gz') as is_gz,
       case when is_gz then string_split(file_name, '.')[1] end as station_id,
       is_gz and object_key = 'raw_readings_data/' || file_name as to_clean
from stored_files
where prefix(object_key, 'raw_readings_data')
