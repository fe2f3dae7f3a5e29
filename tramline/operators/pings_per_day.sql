-- Position rows per UTC day of the feed timestamp.
SELECT CAST(date_trunc('day', to_timestamp(feed_timestamp) AT TIME ZONE 'UTC') AS TIMESTAMP) AS day,
       count(*) AS pings
FROM vehicle_positions GROUP BY 1 ORDER BY 1
