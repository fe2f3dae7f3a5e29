-- Observed and scheduled speed between adjacent stops per route segment.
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
active AS (
    SELECT DISTINCT service_id, date FROM gtfs_calendar_dates a
    WHERE exception_type = '1' AND NOT EXISTS (
        SELECT 1 FROM gtfs_calendar_dates b
        WHERE b.service_id = a.service_id AND b.date = a.date AND b.exception_type = '2')),
dated AS (
    SELECT t.trip_id, t.route_id, t.direction_id,
           CAST(strptime(a.date, '%Y%m%d') AS DATE) AS service_date,
           CAST(epoch(timezone('Europe/Rome', strptime(a.date, '%Y%m%d') + INTERVAL 12 HOUR)) AS BIGINT)
               - 43200 AS origin
    FROM gtfs_trips t JOIN active a ON t.service_id = a.service_id
    WHERE (regexp_full_match(a.date, '[0-9]{8}') AND strftime(try_strptime(a.date, '%Y%m%d'), '%Y%m%d') = a.date)),
times AS (
    SELECT trip_id, CAST(stop_sequence AS INTEGER) AS stop_sequence, stop_id,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN
               CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600
               + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60
               + CAST(split_part(arrival_time, ':', 3) AS BIGINT) END AS arr_s,
           CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN
               CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
               + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
               + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s
    FROM gtfs_stop_times),
schedule AS (
    SELECT d.service_date, d.trip_id, d.route_id, d.direction_id, s.stop_sequence, s.stop_id,
           d.origin + s.arr_s AS sched_arrival, d.origin + s.dep_s AS sched_departure
    FROM dated d JOIN times s ON d.trip_id = s.trip_id),
arr AS (
    SELECT CAST(strptime(start_date, '%Y%m%d') AS DATE) AS service_date, start_date, trip_id,
           stop_sequence, route_id, stop_id, arrival_time
    FROM final_prediction WHERE arrival_time > 0 AND regexp_full_match(start_date, '[0-9]{8}') AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date),
ev AS (
    SELECT a.*, s.sched_arrival FROM arr a JOIN schedule s
        ON a.service_date = s.service_date AND a.trip_id = s.trip_id AND a.stop_sequence = s.stop_sequence),
coords AS (
    SELECT stop_id, CASE WHEN regexp_full_match(trim(stop_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(stop_lat) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(stop_lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(stop_lon) AS DOUBLE) END AS lon
    FROM gtfs_stops),
pts AS (SELECT ev.*, c.lat, c.lon FROM ev JOIN coords c ON ev.stop_id = c.stop_id
        WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL),
pairs AS (
    SELECT a.route_id, a.stop_id AS from_stop, b.stop_id AS to_stop,
           2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS dist,
           b.arrival_time - a.arrival_time AS dt, b.sched_arrival - a.sched_arrival AS ds
    FROM pts a JOIN pts b ON a.start_date = b.start_date AND a.trip_id = b.trip_id
        AND b.stop_sequence = a.stop_sequence + 1)
SELECT route_id, from_stop, to_stop, sum(dist) / sum(dt) AS actual_mps, sum(dist) / sum(ds) AS scheduled_mps,
       count(*) AS n
FROM pairs WHERE dt > 0 AND ds > 0 GROUP BY 1, 2, 3
