-- Observed and scheduled headways per route, stop and service date.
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
obs AS (
    SELECT route_id, stop_id, CAST(strptime(start_date, '%Y%m%d') AS DATE) AS service_date, arrival_time
    FROM final_prediction
    WHERE arrival_time > 0 AND route_id IS NOT NULL AND stop_id IS NOT NULL AND regexp_full_match(start_date, '[0-9]{8}') AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date),
og AS (
    SELECT *, arrival_time - lag(arrival_time) OVER (
        PARTITION BY route_id, stop_id, service_date ORDER BY arrival_time) AS gap
    FROM obs),
o AS (
    SELECT route_id, stop_id, service_date, count(*) AS n_observed, avg(gap) AS mean_headway_s,
           stddev_pop(gap) AS sd_headway_s
    FROM og GROUP BY 1, 2, 3 HAVING count(*) >= 2),
sg AS (
    SELECT route_id, stop_id, service_date, sched_arrival - lag(sched_arrival) OVER (
        PARTITION BY route_id, stop_id, service_date ORDER BY sched_arrival) AS gap
    FROM schedule WHERE sched_arrival IS NOT NULL),
s AS (SELECT route_id, stop_id, service_date, avg(gap) AS mean_sched_headway_s FROM sg GROUP BY 1, 2, 3)
SELECT o.route_id, o.stop_id, o.service_date, o.n_observed, o.mean_headway_s, o.sd_headway_s,
       s.mean_sched_headway_s
FROM o LEFT JOIN s ON o.route_id = s.route_id AND o.stop_id = s.stop_id AND o.service_date = s.service_date
