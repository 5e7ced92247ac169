with years as (select station_id, year, avg(tavg) as mean from ${monthly_means} group by all having count(tavg) = 12),
robust as (
    select station_id, 10 * median((b.mean - a.mean) / (b.year - a.year)) as robust_trend
    from years a join years b using (station_id)
    where a.year < b.year
    group by station_id
)
select station_id, count(*)::int as n_years, min(year) as first_year, max(year) as last_year,
       10 * regr_slope(mean, year) as trend, robust_trend
from years join robust using (station_id)
group by station_id, robust_trend
having count(*) >= 10
