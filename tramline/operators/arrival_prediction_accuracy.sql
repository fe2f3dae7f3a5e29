WITH pings AS (
  SELECT DISTINCT start_date, trip_id, vehicle_timestamp AS ts, current_stop_sequence AS position
  FROM vehicle_positions
  WHERE trip_id IS NOT NULL AND start_date IS NOT NULL AND vehicle_timestamp > 0
), predictions AS (
  SELECT DISTINCT * EXCLUDE (ingest_date) FROM trip_updates WHERE schedule_relationship = 0 AND arrival_time > 0
), stops AS (
  SELECT DISTINCT start_date, trip_id, stop_sequence FROM predictions
), reached AS (
  SELECT s.start_date, s.trip_id, s.stop_sequence, min(p.ts) AS ts
  FROM stops s JOIN pings p ON p.start_date = s.start_date AND p.trip_id = s.trip_id AND p.position > s.stop_sequence
  GROUP BY ALL
), observed AS (
  SELECT * FROM reached r
  WHERE EXISTS (SELECT 1 FROM pings p WHERE p.start_date = r.start_date AND p.trip_id = r.trip_id
                AND p.ts BETWEEN r.ts - 120 AND r.ts - 1)
)
SELECT CAST((o.ts - p.feed_timestamp) // 60 AS BIGINT) AS minutes_ahead, count(*) AS n,
       avg(p.arrival_time - o.ts) AS mean_error_s, avg(abs(p.arrival_time - o.ts)) AS mean_abs_error_s
FROM predictions p JOIN observed o USING (start_date, trip_id, stop_sequence)
WHERE p.feed_timestamp < o.ts
GROUP BY 1
