select record_no, first_day, last_day
from (select *, try_cast(start as date) as first_day, try_cast("end" as date) as last_day from ${flat_records})
where length(start) = 10 and start = first_day::varchar
  and length("end") = 10 and "end" = last_day::varchar
  and first_day <= last_day
