with cells as (
    select year, month, count(*) as n, avg(anomaly) as anomaly, cos(radians(cell_lat + 2.5)) as weight
    from ${temperature_anomalies} join ${station_cells} using (station_id)
    group by year, month, cell_lat, cell_lon
)
select year, month, sum(n)::bigint as n_stations, count(*) as n_cells, sum(anomaly * weight) / sum(weight) as anomaly
from cells
group by all
