-- Trip-update rows lost by the route join.
SELECT t.route_id, count(*) AS rows, count(DISTINCT t.trip_id) AS trips,
       min(t.feed_timestamp) AS first_seen, max(t.feed_timestamp) AS last_seen
FROM trip_updates t
WHERE t.route_id IS NULL OR NOT EXISTS (SELECT 1 FROM gtfs_routes r WHERE r.route_id = t.route_id)
GROUP BY t.route_id
