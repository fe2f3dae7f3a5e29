-- Worst 20 route short names by mean arrival delay, more than 1,000 observations.
SELECT r.route_short_name, avg(t.arrival_delay) / 60.0 AS avg_delay_min, count(*) AS observations
FROM trip_updates t JOIN gtfs_routes r ON t.route_id = r.route_id
WHERE t.arrival_delay IS NOT NULL
GROUP BY r.route_short_name
HAVING count(*) > 1000
ORDER BY avg_delay_min DESC, r.route_short_name
LIMIT 20
