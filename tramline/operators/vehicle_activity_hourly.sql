-- Active vehicles, routes and pings per UTC hour.
SELECT CAST(to_timestamp(CAST(floor(feed_timestamp / 3600) * 3600 AS BIGINT)) AT TIME ZONE 'UTC' AS TIMESTAMP)
           AS hour_start,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT route_id) AS routes, count(*) AS pings
FROM vehicle_positions WHERE vehicle_id IS NOT NULL AND feed_timestamp > 0 GROUP BY 1
