with months as (select * from ${monthly_extremes} where tmax is not null and tmin is not null),
eligible as (
    select this.year, bool_and(this.tmax > past.tmax) as heat, bool_and(this.tmin < past.tmin) as cold
    from months this join months past using (station_id, month)
    where past.year < this.year
    group by station_id, month, this.year
    having count(*) >= 10
)
select year, count(*) as n_eligible, count(*) filter (heat) as n_heat_records, count(*) filter (cold) as n_cold_records
from eligible
group by year
