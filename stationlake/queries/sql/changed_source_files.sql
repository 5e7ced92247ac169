with landed as (
    select file_name, content from ${list_raw_files} join stored_files using (object_key) where to_clean
)
select file_name,
       case when landed.content is null then 'new' when offered.content is null then 'gone'
            when landed.content = offered.content then 'same' else 'changed' end as status,
       octet_length(offered.content) as source_bytes, octet_length(landed.content) as stored_bytes
from (select * from source_files where suffix(file_name, '.gz')) as offered full join landed using (file_name)
