WITH {facts}, {panel},
pts AS (
  SELECT region, category, event, CASE WHEN awards > 0 THEN ln(awards) END AS log_awards, ln(entries) AS log_entries
  FROM periods
)
SELECT pts.*, (SELECT avg(log_awards) FROM pts) AS mean_log_awards, (SELECT avg(log_entries) FROM pts) AS mean_log_entries
FROM pts
