-- Regional NO2 and PM10 as means of station means.
WITH a AS (SELECT DISTINCT * FROM air_readings),
a_spell AS (SELECT lower(trim(region)) AS k, trim(region) AS sp, count(*) AS n FROM a GROUP BY 1, 2),
a_names AS (
    SELECT k, sp AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM a_spell)
    WHERE rn = 1),
aa AS (SELECT a.* REPLACE (n.canonical AS region, upper(a.pollutant) AS pollutant)
       FROM a JOIN a_names n ON lower(trim(a.region)) = n.k),
st AS (
    SELECT region, station_code, pollutant, avg(value) AS v
    FROM aa WHERE value IS NOT NULL AND pollutant IN ('NO2', 'PM10') GROUP BY 1, 2, 3)
SELECT region, avg(v) FILTER (WHERE pollutant = 'NO2') AS no2, avg(v) FILTER (WHERE pollutant = 'PM10') AS pm10,
       count(*) FILTER (WHERE pollutant = 'NO2') AS stations_no2,
       count(*) FILTER (WHERE pollutant = 'PM10') AS stations_pm10
FROM st GROUP BY region
