-- Span of the positions history.
SELECT CAST(to_timestamp(min(feed_timestamp)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_ping,
       CAST(to_timestamp(max(feed_timestamp)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_ping,
       count(DISTINCT floor(feed_timestamp / 86400)) AS days, count(*) AS total_rows
FROM vehicle_positions
