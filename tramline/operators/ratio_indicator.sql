-- Sorted-waste rate and consumed-land share per region and nationally.
WITH m AS (SELECT DISTINCT * FROM municipal_stats),
m_spell AS (SELECT lower(trim(region)) AS k, trim(region) AS sp, count(*) AS n FROM m GROUP BY 1, 2),
m_names AS (
    SELECT k, sp AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM m_spell)
    WHERE rn = 1),
mm AS (SELECT m.* REPLACE (n.canonical AS region) FROM m JOIN m_names n ON lower(trim(m.region)) = n.k),
y AS (SELECT * FROM mm WHERE year = 2024)
SELECT 'region' AS level, region,
       100 * sum(waste_sorted_t) FILTER (WHERE waste_sorted_t IS NOT NULL AND waste_total_t IS NOT NULL)
           / nullif(sum(waste_total_t) FILTER (WHERE waste_sorted_t IS NOT NULL AND waste_total_t IS NOT NULL), 0)
           AS waste_rate,
       100 * sum(consumed_ha) FILTER (WHERE consumed_ha IS NOT NULL AND area_ha IS NOT NULL)
           / nullif(sum(area_ha) FILTER (WHERE consumed_ha IS NOT NULL AND area_ha IS NOT NULL), 0)
           AS land_share
FROM y GROUP BY region
UNION ALL
SELECT 'national', NULL,
       100 * sum(waste_sorted_t) FILTER (WHERE waste_sorted_t IS NOT NULL AND waste_total_t IS NOT NULL)
           / nullif(sum(waste_total_t) FILTER (WHERE waste_sorted_t IS NOT NULL AND waste_total_t IS NOT NULL), 0),
       100 * sum(consumed_ha) FILTER (WHERE consumed_ha IS NOT NULL AND area_ha IS NOT NULL)
           / nullif(sum(area_ha) FILTER (WHERE consumed_ha IS NOT NULL AND area_ha IS NOT NULL), 0)
FROM y
