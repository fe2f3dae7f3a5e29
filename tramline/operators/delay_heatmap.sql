-- Mean delay by route, stop, local hour and their crossings with the hour.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY start_date, trip_id, stop_sequence
        ORDER BY feed_timestamp DESC, ingest_date DESC, arrival_time DESC NULLS LAST,
                 departure_time DESC NULLS LAST, stop_id DESC NULLS LAST,
                 arrival_delay DESC NULLS LAST, departure_delay DESC NULLS LAST,
                 route_id DESC NULLS LAST, vehicle_id DESC NULLS LAST,
                 schedule_relationship DESC NULLS LAST, entity_id DESC NULLS LAST) AS rn
    FROM trip_updates WHERE trip_id IS NOT NULL),
final_prediction AS (
    SELECT start_date, trip_id, stop_sequence, route_id, stop_id, vehicle_id, feed_timestamp,
           arrival_delay, arrival_time, departure_delay, departure_time
    FROM ranked WHERE rn = 1 AND schedule_relationship NOT IN (1, 2)),
arr AS (
    SELECT route_id, stop_id, arrival_delay,
           CAST(hour(timezone('Europe/Rome', to_timestamp(arrival_time))) AS INTEGER) AS hour
    FROM final_prediction WHERE arrival_delay IS NOT NULL AND arrival_time > 0)
SELECT 'route' AS level, route_id, NULL::VARCHAR AS stop_id, NULL::INTEGER AS hour,
       avg(arrival_delay) / 60.0 AS avg_delay_min, count(*) AS n
FROM arr WHERE route_id IS NOT NULL GROUP BY route_id
UNION ALL
SELECT 'stop', NULL, stop_id, NULL, avg(arrival_delay) / 60.0, count(*)
FROM arr WHERE stop_id IS NOT NULL GROUP BY stop_id
UNION ALL
SELECT 'hour', NULL, NULL, hour, avg(arrival_delay) / 60.0, count(*) FROM arr GROUP BY hour
UNION ALL
SELECT 'route_hour', route_id, NULL, hour, avg(arrival_delay) / 60.0, count(*)
FROM arr WHERE route_id IS NOT NULL GROUP BY route_id, hour
UNION ALL
SELECT 'stop_hour', NULL, stop_id, hour, avg(arrival_delay) / 60.0, count(*)
FROM arr WHERE stop_id IS NOT NULL GROUP BY stop_id, hour
