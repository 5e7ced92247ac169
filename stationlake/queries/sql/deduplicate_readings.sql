select station_id, year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun,
       count(*) over same_key as n_rows,
       count(distinct [tavg, tmin, tmax, prcp, wspd, pres, tsun]::varchar) over same_key as n_variants
from ${valid_readings}
window same_key as (partition by station_id, year, month)
qualify row_number() over (
    partition by station_id, year, month
    order by list_count([tavg, tmin, tmax, prcp, wspd, pres, tsun]) desc,
             tavg desc, tmin desc, tmax desc, prcp desc, wspd desc, pres desc, tsun desc
) = 1
