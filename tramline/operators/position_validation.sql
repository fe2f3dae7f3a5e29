-- Failing position rows per rule and ingest day.
WITH flags AS (
    SELECT ingest_date,
           latitude IS NULL AS no_position,
           coalesce(latitude = 0 AND longitude = 0, false) AS zero_position,
           coalesce(NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180), false)
               AS out_of_range,
           coalesce(vehicle_timestamp = 0, false) AS no_clock,
           trip_id IS NULL AS no_trip,
           vehicle_id IS NULL AS no_vehicle
    FROM vehicle_positions),
long AS (
    UNPIVOT flags ON no_position, zero_position, out_of_range, no_clock, no_trip, no_vehicle
        INTO NAME rule VALUE failed)
SELECT rule, ingest_date, count(*) AS failing FROM long WHERE failed GROUP BY rule, ingest_date
