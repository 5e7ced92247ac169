(select * from ${flat_records} where id is not null qualify record_no = max(record_no) over (partition by id))
union all by name
(select * from ${supplement_records}
 qualify row_number() over (partition by id, published_at order by file_name desc, position desc) = 1)
