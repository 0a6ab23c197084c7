WITH {facts},
regions AS (SELECT DISTINCT region FROM facts),
per_year AS (
  SELECT region,
         count(DISTINCT CASE WHEN year = 1972 THEN participant_id END) AS c1,
         count(DISTINCT CASE WHEN year = 1988 THEN participant_id END) AS c2,
         count(DISTINCT CASE WHEN year = 2002 THEN participant_id END) AS c3
  FROM facts GROUP BY region
)
SELECT r.region, CAST(coalesce(p.c1, 0) AS BIGINT) AS count_first, CAST(coalesce(p.c2, 0) AS BIGINT) AS count_mid,
       CAST(coalesce(p.c3, 0) AS BIGINT) AS count_last,
       CAST(coalesce(p.c3, 0) AS DOUBLE) / (coalesce(p.c1, 0) + 1) AS change
FROM regions r LEFT JOIN per_year p ON r.region IS NOT DISTINCT FROM p.region
ORDER BY change DESC
