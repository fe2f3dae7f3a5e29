-- Best and worst metric grade per region, and whether all three metrics share one grade.
WITH m AS (SELECT DISTINCT * FROM municipal_stats),
m_spell AS (SELECT lower(trim(region)) AS k, trim(region) AS sp, count(*) AS n FROM (
    SELECT region FROM m UNION ALL SELECT region FROM (SELECT DISTINCT * FROM air_readings)) GROUP BY 1, 2),
m_names AS (
    SELECT k, sp AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM m_spell)
    WHERE rn = 1),
mm AS (SELECT m.* REPLACE (n.canonical AS region) FROM m JOIN m_names n ON lower(trim(m.region)) = n.k),
wl AS (
    SELECT region,
           sum(waste_sorted_t) FILTER (WHERE waste_sorted_t IS NOT NULL AND waste_total_t IS NOT NULL) AS s,
           sum(waste_total_t) FILTER (WHERE waste_sorted_t IS NOT NULL AND waste_total_t IS NOT NULL) AS t,
           sum(consumed_ha) FILTER (WHERE consumed_ha IS NOT NULL AND area_ha IS NOT NULL) AS c,
           sum(area_ha) FILTER (WHERE consumed_ha IS NOT NULL AND area_ha IS NOT NULL) AS ar
    FROM mm WHERE year = 2024 GROUP BY region),
a AS (SELECT DISTINCT * FROM air_readings),
aa AS (SELECT a.* REPLACE (n.canonical AS region, upper(a.pollutant) AS pollutant)
       FROM a JOIN m_names n ON lower(trim(a.region)) = n.k),
st AS (
    SELECT region, station_code, pollutant, avg(CAST(value AS DECIMAL(18, 6))) AS v
    FROM aa WHERE value IS NOT NULL AND pollutant IN ('NO2', 'PM10') GROUP BY 1, 2, 3),
reg AS (
    SELECT region, avg(v) FILTER (WHERE pollutant = 'NO2') AS no2,
           avg(v) FILTER (WHERE pollutant = 'PM10') AS pm10 FROM st GROUP BY region),
metrics AS (
    SELECT 'waste' AS metric, region, round(100 * s / nullif(t, 0), 1) AS value FROM wl
    UNION ALL SELECT 'land', region, round(100 * c / nullif(ar, 0), 2) FROM wl
    UNION ALL SELECT 'air', region, round((no2 + pm10) / 2, 1) FROM reg),
ranked AS (
    SELECT metric, region, row_number() OVER (
        PARTITION BY metric ORDER BY CASE WHEN metric = 'waste' THEN -value ELSE value END, region) AS rank
    FROM metrics WHERE value IS NOT NULL),
wide AS (
    SELECT region, max(rank) FILTER (WHERE metric = 'waste') AS waste_rank,
           max(rank) FILTER (WHERE metric = 'land') AS land_rank,
           max(rank) FILTER (WHERE metric = 'air') AS air_rank FROM ranked GROUP BY region),
overall AS (
    SELECT *, CAST(waste_rank + land_rank + air_rank AS INTEGER) AS rank_sum FROM wide),
pos AS (
    SELECT region, row_number() OVER (ORDER BY rank_sum, waste_rank, region) AS overall_rank
    FROM overall WHERE rank_sum IS NOT NULL),
card AS (SELECT o.region,
       CAST(waste_rank AS INTEGER) AS waste_rank,
       CASE WHEN waste_rank <= 4 THEN 'A' WHEN waste_rank <= 8 THEN 'B' WHEN waste_rank <= 12 THEN 'C'
            WHEN waste_rank <= 16 THEN 'D' WHEN waste_rank IS NOT NULL THEN 'F' END AS waste_grade,
       CAST(land_rank AS INTEGER) AS land_rank,
       CASE WHEN land_rank <= 4 THEN 'A' WHEN land_rank <= 8 THEN 'B' WHEN land_rank <= 12 THEN 'C'
            WHEN land_rank <= 16 THEN 'D' WHEN land_rank IS NOT NULL THEN 'F' END AS land_grade,
       CAST(air_rank AS INTEGER) AS air_rank,
       CASE WHEN air_rank <= 4 THEN 'A' WHEN air_rank <= 8 THEN 'B' WHEN air_rank <= 12 THEN 'C'
            WHEN air_rank <= 16 THEN 'D' WHEN air_rank IS NOT NULL THEN 'F' END AS air_grade,
       rank_sum, rank_sum / 3.0 AS mean_rank, CAST(p.overall_rank AS INTEGER) AS overall_rank,
       CASE WHEN overall_rank <= 4 THEN 'A' WHEN overall_rank <= 8 THEN 'B' WHEN overall_rank <= 12 THEN 'C'
            WHEN overall_rank <= 16 THEN 'D' WHEN overall_rank IS NOT NULL THEN 'F' END AS overall_grade
FROM overall o LEFT JOIN pos p ON o.region = p.region),
g AS (
    SELECT region, unnest([waste_grade, land_grade, air_grade]) AS grade FROM card)
SELECT region, min(grade) AS best_grade, max(grade) AS worst_grade,
       min(grade) = max(grade) AND count(grade) = 3 AS uniform
FROM g WHERE grade IS NOT NULL GROUP BY region
