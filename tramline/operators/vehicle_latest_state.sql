-- Latest known position per vehicle.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY vehicle_timestamp DESC,
        feed_timestamp DESC, ingest_date DESC, entity_id DESC, trip_id DESC NULLS LAST,
        route_id DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
        speed DESC NULLS LAST, current_status DESC, stop_id DESC NULLS LAST) AS rn
    FROM vehicle_positions WHERE vehicle_id IS NOT NULL AND vehicle_timestamp > 0)
SELECT vehicle_id, vehicle_timestamp, feed_timestamp, trip_id, route_id, latitude, longitude,
       speed, current_status, stop_id
FROM r WHERE rn = 1
