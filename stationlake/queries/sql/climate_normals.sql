select station_id, month, measure, count(*)::int as n_years, avg(value) as normal, stddev_samp(value) as sd
from ${monthly_means} unpivot (value for measure in (tavg, tmin, tmax, prcp, wspd, pres, tsun))
where year between 1991 and 2020
group by all
having count(*) >= 10
