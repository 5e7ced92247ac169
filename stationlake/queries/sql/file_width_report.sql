select file_name,
       coalesce(arg_min(len(fields), line_no), 0)::int as width,
       width = 9 and suffix(file_name, '.gz') as accepted,
       count(*) as n_lines,
       count(*) - count(fields) as n_blank,
       count(*) filter (len(fields) < 9) as n_short,
       count(*) filter (len(fields) > 9) as n_long
from reading_lines left join ${typed_lines} using (file_name, line_no)
group by file_name
