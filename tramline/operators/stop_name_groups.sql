-- Stop IDs sharing a trimmed name, with mean coordinates.
WITH s AS (
    SELECT trim(stop_name) AS stop_name, stop_id, TRY_CAST(trim(stop_lat) AS DOUBLE) AS lat,
           TRY_CAST(trim(stop_lon) AS DOUBLE) AS lon FROM gtfs_stops)
SELECT stop_name, list_sort(list(stop_id)) AS stop_ids, count(*) AS n_stops,
       avg(lat) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS lat,
       avg(lon) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS lon
FROM s GROUP BY stop_name
