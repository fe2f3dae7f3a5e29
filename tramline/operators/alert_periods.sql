-- One record per alert with its active period and affected routes and stops.
WITH latest AS (
    SELECT entity_id, header_text, cause, effect, row_number() OVER (
        PARTITION BY entity_id ORDER BY feed_timestamp DESC, header_text, cause, effect) AS rn
    FROM service_alerts)
SELECT a.entity_id,
       min(feed_timestamp) FILTER (WHERE feed_timestamp > 0) AS first_seen,
       max(feed_timestamp) FILTER (WHERE feed_timestamp > 0) AS last_seen,
       count(DISTINCT feed_timestamp) AS polls,
       any_value(l.header_text) AS header_text, any_value(l.cause) AS cause,
       any_value(l.effect) AS effect,
       coalesce(list_sort(list(DISTINCT route_id) FILTER (WHERE route_id <> '')), []) AS routes,
       coalesce(list_sort(list(DISTINCT stop_id) FILTER (WHERE stop_id <> '')), []) AS stops
FROM service_alerts a JOIN latest l ON a.entity_id = l.entity_id AND l.rn = 1
GROUP BY a.entity_id
