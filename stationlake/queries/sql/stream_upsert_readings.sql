select station_id, year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun, update_id, issued_at
from reading_updates
qualify row_number() over (partition by station_id, year, month order by issued_at desc, update_id desc) = 1
