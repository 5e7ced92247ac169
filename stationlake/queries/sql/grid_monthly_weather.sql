select cell_lat, cell_lon, year, month, count(*) as n_stations, avg(tavg) as mean_tavg, avg(prcp) as mean_prcp
from ${monthly_means} join ${station_cells} using (station_id)
group by all
