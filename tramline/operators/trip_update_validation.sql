-- Failing trip-update rows per rule and ingest day.
WITH flags AS (
    SELECT ingest_date,
           trip_id IS NULL AS no_trip,
           coalesce(route_id, '') = '' AS empty_route,
           NOT coalesce((regexp_full_match(start_date, '[0-9]{8}') AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date), false) AS bad_start_date,
           stop_id IS NULL AS no_stop,
           coalesce(arrival_delay IS NOT NULL AND arrival_time = 0, false) AS time_missing,
           NOT coalesce(schedule_relationship IN (0, 1, 2), false) AS unknown_relationship
    FROM trip_updates),
long AS (
    UNPIVOT flags ON no_trip, empty_route, bad_start_date, no_stop, time_missing,
        unknown_relationship INTO NAME rule VALUE failed)
SELECT rule, ingest_date, count(*) AS failing FROM long WHERE failed GROUP BY rule, ingest_date
