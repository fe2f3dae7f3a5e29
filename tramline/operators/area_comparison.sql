-- Metric means and waste-target misses per macro-area of regions.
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
rm AS (SELECT metric, region, CAST(value AS DOUBLE) AS value FROM metrics WHERE value IS NOT NULL),
area_n AS (
    SELECT n.canonical AS region, s.area, count(*) AS c
    FROM municipal_stats s JOIN m_names n ON lower(trim(s.region)) = n.k GROUP BY 1, 2),
areas AS (
    SELECT region, area FROM (
        SELECT *, row_number() OVER (PARTITION BY region ORDER BY c DESC, area) AS rn FROM area_n)
    WHERE rn = 1)
SELECT a.area, rm.metric, avg(rm.value) AS mean_value, count(*) AS regions,
       CASE WHEN rm.metric = 'waste' THEN count(*) FILTER (WHERE rm.value < 65) END AS n_missing_target
FROM rm JOIN areas a ON rm.region = a.region GROUP BY 1, 2
