-- Error of earlier arrival predictions against the final one, by stops ahead.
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
fin AS (
    SELECT start_date, trip_id, stop_sequence, feed_timestamp AS final_ts, arrival_time AS final_time
    FROM final_prediction WHERE arrival_time > 0),
tu AS (
    SELECT DISTINCT feed_timestamp, entity_id, trip_id, route_id, start_date, vehicle_id, stop_sequence,
           stop_id, arrival_delay, arrival_time, departure_delay, departure_time, schedule_relationship
    FROM trip_updates WHERE trip_id IS NOT NULL),
firsts AS (
    SELECT feed_timestamp, entity_id, start_date, trip_id, min(stop_sequence) AS first_seq
    FROM trip_updates WHERE trip_id IS NOT NULL GROUP BY 1, 2, 3, 4),
pred AS (
    SELECT t.start_date, t.trip_id, t.stop_sequence, t.feed_timestamp, t.arrival_time,
           t.stop_sequence - f.first_seq AS horizon
    FROM tu t JOIN firsts f ON t.feed_timestamp = f.feed_timestamp AND t.entity_id = f.entity_id
        AND t.start_date = f.start_date AND t.trip_id = f.trip_id
    WHERE t.schedule_relationship = 0 AND t.arrival_time > 0)
SELECT CAST(p.horizon AS INTEGER) AS horizon, count(*) AS n,
       avg(p.arrival_time - x.final_time) AS mean_error_s,
       avg(abs(p.arrival_time - x.final_time)) AS mean_abs_error_s
FROM pred p JOIN fin x ON p.start_date = x.start_date AND p.trip_id = x.trip_id
    AND p.stop_sequence = x.stop_sequence
WHERE p.feed_timestamp < x.final_ts
GROUP BY 1
