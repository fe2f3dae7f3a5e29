-- Stored rows, distinct rows and exact duplicates per feed table and ingest day.
WITH counts AS (
    SELECT 'trip_updates' AS table_name, ingest_date, count(*) AS rows FROM trip_updates GROUP BY 2
    UNION ALL SELECT 'vehicle_positions', ingest_date, count(*) FROM vehicle_positions GROUP BY 2
    UNION ALL SELECT 'service_alerts', ingest_date, count(*) FROM service_alerts GROUP BY 2),
uniq AS (
    SELECT 'trip_updates' AS table_name, ingest_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM trip_updates) GROUP BY 2
    UNION ALL SELECT 'vehicle_positions', ingest_date, count(*)
    FROM (SELECT DISTINCT * FROM vehicle_positions) GROUP BY 2
    UNION ALL SELECT 'service_alerts', ingest_date, count(*)
    FROM (SELECT DISTINCT * FROM service_alerts) GROUP BY 2)
SELECT c.table_name, c.ingest_date, c.rows, u.distinct_rows, c.rows - u.distinct_rows AS duplicate_rows
FROM counts c JOIN uniq u ON c.table_name = u.table_name AND c.ingest_date = u.ingest_date
