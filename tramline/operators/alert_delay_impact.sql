-- Mean arrival delay per route inside and outside the active periods of alerts naming it.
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
    SELECT route_id, arrival_time, arrival_delay FROM final_prediction
    WHERE arrival_delay IS NOT NULL AND arrival_time > 0 AND route_id IS NOT NULL),
periods AS (
    SELECT entity_id, route_id, min(feed_timestamp) AS lo, max(feed_timestamp) AS hi
    FROM service_alerts WHERE route_id IS NOT NULL GROUP BY 1, 2),
flagged AS (
    SELECT a.*, EXISTS (SELECT 1 FROM periods p WHERE p.route_id = a.route_id
                        AND a.arrival_time BETWEEN p.lo AND p.hi) AS under_alert
    FROM arr a)
SELECT route_id, under_alert, avg(arrival_delay) / 60.0 AS avg_delay_min, count(*) AS n
FROM flagged GROUP BY 1, 2
