select station_id,
       (case when latitude = 90 then 85 else floor(latitude / 5) * 5 end)::int as cell_lat,
       (case when longitude = 180 then -180 else floor(longitude / 5) * 5 end)::int as cell_lon
from ${located_stations}
