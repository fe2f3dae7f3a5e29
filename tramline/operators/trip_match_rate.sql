-- Share of realtime trips per route and start date found in the schedule.
WITH rt AS (SELECT DISTINCT route_id, start_date, trip_id FROM trip_updates WHERE trip_id IS NOT NULL),
m AS (
    SELECT rt.*, EXISTS (SELECT 1 FROM gtfs_trips g WHERE g.trip_id = rt.trip_id) AS matched FROM rt)
SELECT route_id, start_date, count(*) AS rt_trips, count(*) FILTER (WHERE matched) AS matched_trips,
       count(*) FILTER (WHERE matched) / count(*) AS match_share
FROM m GROUP BY route_id, start_date
