WITH {facts}, {panel},
pts AS (SELECT CASE WHEN awards > 0 THEN ln(awards) END AS y, ln(entries) AS x FROM periods),
m AS (SELECT avg(y) AS my, avg(x) AS mx, count(*) AS n FROM pts),
s AS (SELECT sum(pts.y - m.my) AS numerator, sum(pts.x - m.mx) AS denominator, any_value(m.n) AS n FROM pts CROSS JOIN m)
SELECT numerator, denominator, CASE WHEN abs(denominator) > 1e-9 * n THEN numerator / denominator END AS slope FROM s
