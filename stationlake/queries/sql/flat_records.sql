select record_no, id, name['en'] as english_name, country, region,
       location.latitude as latitude, location.longitude as longitude, location.elevation as elevation,
       timezone, inventory.daily.start as start, inventory.daily."end" as "end"
from station_catalog
