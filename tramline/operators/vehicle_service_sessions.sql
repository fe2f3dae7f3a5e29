-- Service sessions per vehicle: pings split where the silence exceeds 900 seconds.
WITH p AS (
    SELECT vehicle_id, vehicle_timestamp, trip_id, route_id FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND vehicle_timestamp > 0),
ts AS (SELECT DISTINCT vehicle_id, vehicle_timestamp FROM p),
marked AS (
    SELECT *, CASE WHEN vehicle_timestamp - lag(vehicle_timestamp) OVER (
        PARTITION BY vehicle_id ORDER BY vehicle_timestamp) > 900 THEN 1 ELSE 0 END AS brk
    FROM ts),
sess AS (
    SELECT *, sum(brk) OVER (PARTITION BY vehicle_id ORDER BY vehicle_timestamp
                             ROWS UNBOUNDED PRECEDING) AS sid
    FROM marked),
bounds AS (
    SELECT vehicle_id, sid, min(vehicle_timestamp) AS session_start,
           max(vehicle_timestamp) AS session_end, count(*) AS pings
    FROM sess GROUP BY 1, 2)
SELECT b.vehicle_id, b.session_start, b.session_end, b.pings,
       count(DISTINCT p.trip_id) AS trips, count(DISTINCT p.route_id) AS routes
FROM bounds b JOIN p ON p.vehicle_id = b.vehicle_id
    AND p.vehicle_timestamp BETWEEN b.session_start AND b.session_end
GROUP BY 1, 2, 3, 4
