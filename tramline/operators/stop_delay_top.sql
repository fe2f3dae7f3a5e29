-- Worst 20 stop names by mean arrival delay, more than 500 observations.
SELECT s.stop_name, avg(t.arrival_delay) / 60.0 AS avg_delay_min, count(*) AS n
FROM trip_updates t JOIN gtfs_stops s ON t.stop_id = s.stop_id
WHERE t.arrival_delay IS NOT NULL
GROUP BY s.stop_name
HAVING count(*) > 500
ORDER BY avg_delay_min DESC, s.stop_name
LIMIT 20
