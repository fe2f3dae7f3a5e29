-- Last prediction per (start_date, trip_id, stop_sequence), skipped and no-data dropped.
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
    FROM ranked WHERE rn = 1 AND schedule_relationship NOT IN (1, 2))
SELECT * FROM final_prediction
