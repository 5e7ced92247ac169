select station_id, year, month, anomaly, median(theirs) as expected, count(*)::int as n_neighbours
from ${neighbour_months}
group by station_id, year, month, anomaly
having n_neighbours >= 3 and abs(round(anomaly - expected, 9)) > 5
