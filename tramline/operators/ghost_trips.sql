-- Scheduled trips seen in neither feed while the collector ran.
WITH active AS (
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
spans AS (
    SELECT service_date, trip_id, route_id, min(sched_arrival) AS lo, max(sched_arrival) AS hi
    FROM schedule GROUP BY 1, 2, 3 HAVING min(sched_arrival) IS NOT NULL),
polls AS (
    SELECT DISTINCT feed_timestamp FROM trip_updates WHERE feed_timestamp > 0
    UNION SELECT DISTINCT feed_timestamp FROM vehicle_positions WHERE feed_timestamp > 0),
seen AS (
    SELECT DISTINCT trip_id, start_date FROM trip_updates WHERE trip_id IS NOT NULL
    UNION SELECT DISTINCT trip_id, start_date FROM vehicle_positions WHERE trip_id IS NOT NULL)
SELECT s.service_date, s.route_id, s.trip_id
FROM spans s
WHERE EXISTS (SELECT 1 FROM polls p WHERE p.feed_timestamp BETWEEN s.lo AND s.hi)
  AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.trip_id = s.trip_id
                  AND x.start_date = strftime(s.service_date, '%Y%m%d'))
