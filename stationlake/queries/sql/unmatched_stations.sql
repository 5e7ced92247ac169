with covered as (select distinct id from ${filter_covered} where id is not null)
select station_id,
       case when station_id is null then 'null_id'
            when station_id in (select id from station_catalog) then 'not_covered' else 'not_listed' end as problem,
       count(*) as n_readings, min(year) as first_year, max(year) as last_year
from readings anti join covered on id = station_id
group by station_id
union all
select id, 'no_readings', 0, null, null from covered anti join readings on id = station_id
