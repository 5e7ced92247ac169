with split as (
    select *,
           [regexp_replace(regexp_replace(field, '^\s*"(.*)"\s*$', '\1'), '^[[:space:]]+|[[:space:]]+$', '', 'g')
            for field in regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)] as fields
    from ${tag_station_id}
    where regexp_matches(line, '[^[:space:]]')
),
numbers as (
    select *,
           [case when regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)')
                 then try_cast(trunc(try_cast(field as double)) as int) end for field in fields] as ints,
           [case when regexp_full_match(field, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN')
                 then try_cast(field as float) end for field in fields] as floats
    from split
)
select * exclude (ints, floats), ints[1] as year, ints[2] as month, floats[3] as tavg, floats[4] as tmin,
       floats[5] as tmax, floats[6] as prcp, floats[7] as wspd, floats[8] as pres, ints[9] as tsun
from numbers
