-- Reliability per transit mode.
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
    SELECT CASE r.route_type WHEN '0' THEN 'tram' WHEN '1' THEN 'metro' WHEN '2' THEN 'rail'
                WHEN '3' THEN 'bus' ELSE 'other' END AS mode, f.arrival_delay
    FROM final_prediction f JOIN gtfs_routes r ON f.route_id = r.route_id
    WHERE f.arrival_delay IS NOT NULL),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY mode ORDER BY arrival_delay) AS rn,
           count(*) OVER (PARTITION BY mode) AS cnt FROM arr)
SELECT mode,
       count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 300) / count(*) AS on_time_share,
       avg(arrival_delay) / 60.0 AS avg_delay_min,
       CAST(min(arrival_delay) FILTER (WHERE rn >= ceil(0.9 * cnt)) AS INTEGER) AS p90_delay_s,
       count(*) AS n
FROM ordered GROUP BY mode
