select file_name, line_no, line,
       case when not suffix(file_name, '.gz') then 'not_gz'
            when width <> 9 then 'file_width'
            when len(fields) < 9 then 'short_line'
            when len(fields) > 9 then 'long_line'
            when list_count([year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun])
                 < len([field for field in fields if field <> '']) then 'bad_value' end as reason
from ${typed_lines} join ${file_width_report} using (file_name)
where reason is not null
