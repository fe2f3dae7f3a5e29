-- Dwell at stops per route and stop: runs of a vehicle's consecutive pings standing at one stop
-- (STOPPED_AT is status 1), broken by silences over 300 seconds.
WITH pings AS (
    SELECT vehicle_id, vehicle_timestamp AS ts,
           min(CASE WHEN current_status = 1 AND stop_id IS NOT NULL THEN stop_id END) AS stop_id,
           min(CASE WHEN current_status = 1 AND stop_id IS NOT NULL THEN route_id END) AS route_id
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND vehicle_timestamp > 0
    GROUP BY 1, 2),
prev AS (
    SELECT *, lag(stop_id) OVER w AS prev_stop_id, lag(ts) OVER w AS prev_ts
    FROM pings WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)),
marked AS (
    SELECT *, sum(CASE WHEN prev_stop_id IS NULL OR prev_stop_id <> stop_id OR ts - prev_ts > 300
                       THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vehicle_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
    FROM prev WHERE stop_id IS NOT NULL),
visits AS (
    SELECT vehicle_id, visit, any_value(stop_id) AS stop_id, min(route_id) AS route_id,
           max(ts) - min(ts) AS dwell_s, count(*) AS pings
    FROM marked GROUP BY 1, 2)
SELECT route_id, stop_id, count(*) AS visits, sum(pings) AS pings,
       avg(dwell_s) AS avg_dwell_s, max(dwell_s) AS max_dwell_s
FROM visits GROUP BY 1, 2
