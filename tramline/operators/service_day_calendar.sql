-- Services running per date with weekday and scheduled trips.
WITH active AS (
    SELECT DISTINCT service_id, date FROM gtfs_calendar_dates a
    WHERE exception_type = '1' AND NOT EXISTS (
        SELECT 1 FROM gtfs_calendar_dates b
        WHERE b.service_id = a.service_id AND b.date = a.date AND b.exception_type = '2'))
SELECT a.service_id, CAST(strptime(a.date, '%Y%m%d') AS DATE) AS service_date,
       CAST(isodow(strptime(a.date, '%Y%m%d')) AS INTEGER) AS weekday,
       (SELECT count(*) FROM gtfs_trips t WHERE t.service_id = a.service_id) AS trips
FROM active a
