WITH {facts},
g AS (
  SELECT region, year, sum(gold + silver + bronze) AS awards, count(*) AS entries
  FROM facts WHERE year IS NOT NULL GROUP BY region, year
),
pts AS (SELECT year, ln(entries) AS x, ln(awards) AS y FROM g WHERE awards > 0),
m AS (SELECT year, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM pts GROUP BY year),
s AS (
  SELECT p.year, m.n, m.mx, m.my,
         sum((p.x - m.mx) * (p.y - m.my)) AS sxy, sum((p.x - m.mx) * (p.x - m.mx)) AS sxx,
         sum((p.y - m.my) * (p.y - m.my)) AS syy
  FROM pts p JOIN m ON p.year = m.year GROUP BY p.year, m.n, m.mx, m.my
),
f AS (SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope FROM s)
SELECT year, CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept,
       CASE WHEN slope IS NOT NULL AND syy > 0 THEN (sxy * sxy) / (sxx * syy) END AS r2
FROM f ORDER BY year
