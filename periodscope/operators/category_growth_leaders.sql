WITH {facts}, {panel},
g AS (
  SELECT region, category, sum(rate_post) - (0.8::DOUBLE * sum(rate_pre) + 0.2::DOUBLE * sum(rate_pivot)) AS growth
  FROM rates GROUP BY region, category
),
best AS (SELECT category, max(growth) AS top, count(*) AS regions FROM g GROUP BY category)
SELECT g.category, g.region, g.growth, CAST(b.regions AS BIGINT) AS regions
FROM g JOIN best b ON g.category IS NOT DISTINCT FROM b.category AND round(g.growth, 11) = round(b.top, 11)
