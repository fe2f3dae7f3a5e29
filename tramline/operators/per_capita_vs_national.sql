-- Waste per resident per region against the national figure.
WITH m AS (SELECT DISTINCT * FROM municipal_stats),
m_spell AS (SELECT lower(trim(region)) AS k, trim(region) AS sp, count(*) AS n FROM m GROUP BY 1, 2),
m_names AS (
    SELECT k, sp AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM m_spell)
    WHERE rn = 1),
mm AS (SELECT m.* REPLACE (n.canonical AS region) FROM m JOIN m_names n ON lower(trim(m.region)) = n.k),
y AS (SELECT * FROM mm WHERE year = 2024 AND waste_total_t IS NOT NULL AND population IS NOT NULL),
nat AS (SELECT 1000 * sum(waste_total_t) / sum(population) AS k FROM y),
reg AS (SELECT region, 1000 * sum(waste_total_t) / sum(population) AS k FROM y GROUP BY region)
SELECT reg.region, reg.k AS kg_per_capita, nat.k AS national_kg_per_capita,
       100 * (reg.k / nat.k - 1) AS pct_vs_national
FROM reg, nat
