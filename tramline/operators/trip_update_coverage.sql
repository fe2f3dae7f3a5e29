-- Trip-update rows and distinct route IDs.
SELECT count(*) AS rows, count(DISTINCT route_id) AS routes FROM trip_updates
