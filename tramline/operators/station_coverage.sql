-- Valid-day coverage of stations per region and pollutant.
WITH a AS (SELECT DISTINCT * FROM air_readings),
a_spell AS (SELECT lower(trim(region)) AS k, trim(region) AS sp, count(*) AS n FROM a GROUP BY 1, 2),
a_names AS (
    SELECT k, sp AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM a_spell)
    WHERE rn = 1),
aa AS (SELECT a.* REPLACE (n.canonical AS region, upper(a.pollutant) AS pollutant)
       FROM a JOIN a_names n ON lower(trim(a.region)) = n.k),
st AS (
    SELECT region, pollutant, station_code,
           count(DISTINCT measured_on) FILTER (WHERE value IS NOT NULL) AS valid_days
    FROM aa GROUP BY 1, 2, 3)
SELECT region, pollutant, count(*) AS stations, avg(valid_days) AS mean_valid_days,
       count(*) FILTER (WHERE valid_days < 183) AS thin_stations
FROM st GROUP BY region, pollutant
