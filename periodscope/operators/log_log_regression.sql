WITH {facts}, {panel},
pts AS (SELECT ln(entries) AS x, ln(awards) AS y FROM periods WHERE awards > 0),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my FROM pts),
s AS (
  SELECT m.n, m.mx, m.my,
         sum((x - m.mx) * (y - m.my)) AS sxy, sum((x - m.mx) * (x - m.mx)) AS sxx, sum((y - m.my) * (y - m.my)) AS syy
  FROM pts, m GROUP BY m.n, m.mx, m.my
),
f AS (SELECT n, mx, my, syy, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope, sxy, sxx FROM s)
SELECT CAST(coalesce((SELECT n FROM m), 0) AS BIGINT) AS n,
       (SELECT slope FROM f) AS slope,
       (SELECT my - slope * mx FROM f) AS intercept,
       (SELECT CASE WHEN slope IS NOT NULL AND syy > 0 THEN (sxy * sxy) / (sxx * syy) END FROM f) AS r2
