-- Mean delay in wet or dry and hot or mild UTC hours.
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
w AS (
    SELECT CAST(floor(epoch(hour_ts) / 3600) * 3600 AS BIGINT) AS hour_s,
           avg(precipitation_mm) AS precipitation_mm, avg(temperature_c) AS temperature_c
    FROM weather_hourly GROUP BY 1),
m AS (
    SELECT f.arrival_delay, w.precipitation_mm, w.temperature_c
    FROM final_prediction f
    JOIN w ON CAST(floor(f.arrival_time / 3600) * 3600 AS BIGINT) = w.hour_s
    WHERE f.arrival_delay IS NOT NULL AND f.arrival_time > 0 AND w.temperature_c IS NOT NULL)
SELECT precipitation_mm > 0 AS is_wet, temperature_c >= 30 AS is_hot,
       avg(arrival_delay) / 60.0 AS avg_delay_min, count(*) AS n
FROM m GROUP BY 1, 2
