WITH {facts},
g AS (
  SELECT category, region,
         CAST(sum(CASE WHEN year = 1972 THEN gold ELSE 0 END) AS BIGINT) AS gold_first,
         CAST(sum(CASE WHEN year = 1988 THEN gold ELSE 0 END) AS BIGINT) AS gold_mid,
         CAST(sum(CASE WHEN year = 2002 THEN gold ELSE 0 END) AS BIGINT) AS gold_last
  FROM facts GROUP BY category, region
)
SELECT * FROM g WHERE gold_first > 0 OR gold_mid > 0 OR gold_last > 0
ORDER BY category, gold_last DESC
