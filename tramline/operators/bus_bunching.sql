-- Consecutive arrivals of different vehicles at one stop within 120 s.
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
    SELECT route_id, stop_id, start_date, trip_id, arrival_time, vehicle_id,
           lag(arrival_time) OVER w AS prev_time, lag(trip_id) OVER w AS prev_trip_id,
           lag(vehicle_id) OVER w AS prev_vehicle
    FROM final_prediction
    WHERE arrival_time > 0 AND route_id IS NOT NULL AND stop_id IS NOT NULL
    WINDOW w AS (PARTITION BY route_id, stop_id ORDER BY arrival_time, start_date, trip_id))
SELECT route_id, stop_id, start_date, trip_id, arrival_time, prev_trip_id,
       arrival_time - prev_time AS headway_s
FROM arr
WHERE vehicle_id IS NOT NULL AND prev_vehicle IS NOT NULL AND vehicle_id <> prev_vehicle
  AND arrival_time - prev_time <= 120
