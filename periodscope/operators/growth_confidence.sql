WITH {facts}, {panel},
by_event AS (
  SELECT region, event, sum(rate_post - (0.8::DOUBLE * rate_pre + 0.2::DOUBLE * rate_pivot)) AS raw FROM rates GROUP BY region, event
),
changes AS (SELECT region, CASE WHEN abs(raw) <= 1e-9 THEN 0 ELSE raw END AS change FROM by_event)
SELECT region, sum(change) AS growth, count(*) AS events, stddev_samp(change) AS change_stddev,
       stddev_samp(change) * sqrt(count(*)) AS growth_error,
       max(abs(change)) / nullif(sum(abs(change)), 0) AS largest_share
FROM changes GROUP BY region
