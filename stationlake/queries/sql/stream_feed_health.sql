select (issued_at at time zone 'UTC')::date as issue_date, count(*) as n_deliveries,
       count(distinct update_id) as n_updates, count(distinct station_id) as n_stations,
       count(distinct update_id) filter (delay > 48 * 3600) as n_late, floor(max(delay))::bigint as max_delay_seconds
from (select *, (epoch_us(received_at) - epoch_us(issued_at)) / 1000000 as delay from reading_updates)
group by all
