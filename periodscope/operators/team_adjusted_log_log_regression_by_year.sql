WITH {facts},
one AS (
  SELECT event, max(CAST(trunc(team_size) AS INTEGER)) AS size FROM team_sizes WHERE trunc(team_size) >= 1 GROUP BY event
),
points AS (
  SELECT region, year, ln(sum((gold + silver + bronze) / coalesce(size, 1))) AS y, ln(sum(1 / coalesce(size, 1))) AS x
  FROM facts LEFT JOIN one USING (event) WHERE year IS NOT NULL
  GROUP BY region, year HAVING sum(gold + silver + bronze) > 0
),
spread AS (SELECT year, count(*) AS n, max(x) - min(x) > 1e-9 AS x_varies, max(y) - min(y) > 1e-9 AS y_varies FROM points GROUP BY year)
SELECT year, n,
       CASE WHEN any_value(x_varies) THEN covar_pop(y, x) / var_pop(x) END AS slope,
       CASE WHEN any_value(x_varies) THEN avg(y) - avg(x) * covar_pop(y, x) / var_pop(x) END AS intercept,
       CASE WHEN any_value(x_varies AND y_varies) THEN covar_pop(y, x) ** 2 / (var_pop(x) * var_pop(y)) END AS r2
FROM points JOIN spread USING (year) GROUP BY year, n
