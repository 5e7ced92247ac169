with years as (
    select station_id, year, sum(amount) as total_prcp from ${monthly_extremes} group by all having count(amount) = 12
)
select country, year,
       (row_number() over (partition by country, year order by total_prcp desc, station_id))::int as rank,
       station_id, english_name, total_prcp
from years join ${station_dimension} using (station_id)
qualify rank <= 5
