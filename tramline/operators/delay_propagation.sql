-- Delay carried between consecutive observed stops of each trip, per route and local hour
-- (Europe/Rome) of the later stop, with the least-squares slope of the later delay on the earlier.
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
pairs AS (
    SELECT route_id,
           CAST(hour(timezone('Europe/Rome', to_timestamp(arrival_time))) AS INTEGER) AS hour,
           lag(CAST(arrival_delay AS DOUBLE)) OVER (
               PARTITION BY start_date, trip_id ORDER BY stop_sequence) AS from_delay,
           CAST(arrival_delay AS DOUBLE) AS to_delay
    FROM final_prediction
    WHERE arrival_delay IS NOT NULL AND arrival_time > 0 AND route_id IS NOT NULL)
SELECT route_id, hour, count(*) AS pairs, avg(from_delay) AS mean_from_delay_s,
       avg(to_delay) AS mean_to_delay_s, avg(to_delay - from_delay) AS mean_change_s,
       avg(CASE WHEN to_delay > from_delay THEN 1.0 ELSE 0.0 END) AS growing_share,
       regr_slope(to_delay, from_delay) AS carry_slope
FROM pairs WHERE from_delay IS NOT NULL
GROUP BY route_id, hour
