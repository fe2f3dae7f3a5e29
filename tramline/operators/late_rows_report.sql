-- Rows stored on a later UTC day than their feed timestamp.
WITH t AS (
    SELECT 'trip_updates' AS table_name, ingest_date, feed_timestamp FROM trip_updates
    UNION ALL SELECT 'vehicle_positions', ingest_date, feed_timestamp FROM vehicle_positions
    UNION ALL SELECT 'service_alerts', ingest_date, feed_timestamp FROM service_alerts),
l AS (
    SELECT table_name, ingest_date, feed_timestamp,
           CAST(ingest_date - CAST(to_timestamp(feed_timestamp) AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
               AS lag_days
    FROM t WHERE feed_timestamp > 0)
SELECT table_name, ingest_date, lag_days, count(*) AS rows, count(DISTINCT feed_timestamp) AS polls
FROM l WHERE lag_days >= 1 GROUP BY table_name, ingest_date, lag_days
