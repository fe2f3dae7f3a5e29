-- Least-squares fit of arrival delay on hourly precipitation and temperature.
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
    SELECT CAST(f.arrival_delay AS DOUBLE) AS y, w.precipitation_mm AS p, w.temperature_c AS t
    FROM final_prediction f
    JOIN w ON CAST(floor(f.arrival_time / 3600) * 3600 AS BIGINT) = w.hour_s
    WHERE f.arrival_delay IS NOT NULL AND f.arrival_time > 0 AND w.temperature_c IS NOT NULL),
s AS (
    SELECT count(*) AS n, avg(y) AS my, avg(p) AS mp, avg(t) AS mt,
           covar_pop(p, y) AS spy, covar_pop(t, y) AS sty, var_pop(p) AS spp, var_pop(t) AS stt,
           covar_pop(p, t) AS spt, corr(y, p) AS rp, corr(y, t) AS rt FROM m),
b AS (
    SELECT *, (spy * stt - sty * spt) / (spp * stt - spt * spt) AS b1,
           (sty * spp - spy * spt) / (spp * stt - spt * spt) AS b2 FROM s)
SELECT 'intercept' AS term, my - b1 * mp - b2 * mt AS coefficient, n FROM b
UNION ALL SELECT 'precipitation_mm', b1, n FROM b
UNION ALL SELECT 'temperature_c', b2, n FROM b
UNION ALL SELECT 'corr_precipitation', rp, n FROM b
UNION ALL SELECT 'corr_temperature', rt, n FROM b
