-- Stored trip updates with a parsed service date, a relationship label and UTC instants.
SELECT *,
       CASE WHEN regexp_full_match(start_date, '[0-9]{8}')
                 AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date
            THEN CAST(strptime(start_date, '%Y%m%d') AS DATE) END AS service_date,
       CASE schedule_relationship WHEN 0 THEN 'SCHEDULED' WHEN 1 THEN 'SKIPPED'
            WHEN 2 THEN 'NO_DATA' END AS relationship,
       to_timestamp(feed_timestamp) AS feed_time,
       CASE WHEN arrival_time <> 0 THEN to_timestamp(arrival_time) END AS arrival_at,
       CASE WHEN departure_time <> 0 THEN to_timestamp(departure_time) END AS departure_at
FROM trip_updates
