with months as (
    select means.* replace (extremes.tmin as tmin, extremes.tmax as tmax), day(last_day(first_day)) as days
    from ${monthly_means} as means join ${monthly_extremes} as extremes using (station_id, number)
)
select station_id, year, count(*)::int as n_months, count(tavg)::int as n_tavg_months,
       count(prcp)::int as n_prcp_months,
       weighted_avg(tavg, days) as mean_tavg, weighted_avg(wspd, days) as mean_wspd,
       weighted_avg(pres, days) as mean_pres, sum(prcp) as total_prcp, sum(tsun) as total_tsun,
       min(tmin) as min_tmin, max(tmax) as max_tmax
from months
group by station_id, year
