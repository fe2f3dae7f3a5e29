-- Daily on-time performance per route.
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
    SELECT CAST(strptime(start_date, '%Y%m%d') AS DATE) AS service_date, route_id, trip_id,
           arrival_delay
    FROM final_prediction
    WHERE arrival_delay IS NOT NULL AND route_id IS NOT NULL AND (regexp_full_match(start_date, '[0-9]{8}') AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date))
SELECT service_date, route_id, count(*) AS arrivals,
       count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (WHERE arrival_delay < -60) AS early,
       count(*) FILTER (WHERE arrival_delay > 300) AS late,
       count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 300) / count(*) AS on_time_share,
       count(DISTINCT trip_id) AS trips
FROM arr GROUP BY service_date, route_id
