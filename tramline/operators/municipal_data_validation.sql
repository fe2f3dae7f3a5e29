-- Failing municipal records per rule and year.
WITH m AS (SELECT DISTINCT * FROM municipal_stats),
m_spell AS (SELECT lower(trim(region)) AS k, trim(region) AS sp, count(*) AS n FROM m GROUP BY 1, 2),
m_names AS (
    SELECT k, sp AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM m_spell)
    WHERE rn = 1),
r AS (SELECT s.*, n.canonical FROM municipal_stats s JOIN m_names n ON lower(trim(s.region)) = n.k),
copies AS (SELECT year, count(*) - 1 AS extra FROM municipal_stats GROUP BY municipality_code, region, area, municipality, year, population, waste_total_t, waste_sorted_t, area_ha, consumed_ha),
failing AS (
    SELECT 'repeated_row' AS rule, year, sum(extra) AS failing FROM copies WHERE extra > 0 GROUP BY 2
    UNION ALL SELECT 'sorted_exceeds_total', year, count(*) FROM r WHERE waste_sorted_t > waste_total_t GROUP BY 2
    UNION ALL SELECT 'missing_waste', year, count(*) FROM r
        WHERE year > 2006 AND (waste_total_t IS NULL OR waste_sorted_t IS NULL) GROUP BY 2
    UNION ALL SELECT 'missing_land', year, count(*) FROM r
        WHERE year IN (2006, 2024) AND (consumed_ha IS NULL OR area_ha IS NULL) GROUP BY 2
    UNION ALL SELECT 'region_spelling', year, count(*) FROM r WHERE region <> canonical GROUP BY 2)
SELECT rule, CAST(year AS INTEGER) AS year, CAST(failing AS BIGINT) AS failing FROM failing
