select station_id, year, month, update_id, tavg, tmin, tmax, prcp, wspd, pres, tsun
from ${stream_deduplicate_updates}
where route = 'accepted'
qualify row_number() over (partition by station_id order by year desc, month desc, issued_at desc, update_id desc) = 1
