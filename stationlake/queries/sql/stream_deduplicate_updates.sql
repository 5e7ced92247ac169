select distinct *,
       case when station_id is not null and year between 1 and 9999 and month between 1 and 12
            then 'accepted' else 'quarantined' end as route
from reading_updates
