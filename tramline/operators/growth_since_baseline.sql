-- Land consumed since 2006 per region and its share of national growth.
WITH m AS (SELECT DISTINCT * FROM municipal_stats),
m_spell AS (SELECT lower(trim(region)) AS k, trim(region) AS sp, count(*) AS n FROM m GROUP BY 1, 2),
m_names AS (
    SELECT k, sp AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM m_spell)
    WHERE rn = 1),
mm AS (SELECT m.* REPLACE (n.canonical AS region) FROM m JOIN m_names n ON lower(trim(m.region)) = n.k),
town AS (
    SELECT region, municipality_code, max(consumed_ha) FILTER (WHERE year = 2006) AS b,
           max(consumed_ha) FILTER (WHERE year = 2024) AS c
    FROM mm WHERE year IN (2006, 2024) GROUP BY 1, 2),
reg AS (
    SELECT region, sum(b) AS consumed_base, sum(c) AS consumed_now, sum(c) - sum(b) AS growth_ha
    FROM town WHERE b IS NOT NULL AND c IS NOT NULL GROUP BY region)
SELECT *, growth_ha / nullif(sum(growth_ha) OVER (), 0) AS share FROM reg
