WITH {facts},
board AS (
  SELECT region, sum(gold + silver + bronze) AS total_awards
  FROM facts WHERE gold + silver + bronze > 0
  GROUP BY region
),
leaders AS (
  SELECT region FROM board ORDER BY total_awards DESC, region ASC NULLS LAST LIMIT 10
)
SELECT f.region, f.year, CAST(sum(f.gold + f.silver + f.bronze) AS BIGINT) AS total_awards
FROM facts f
WHERE f.region IN (SELECT region FROM leaders WHERE region IS NOT NULL)
GROUP BY f.region, f.year
ORDER BY f.region, f.year
