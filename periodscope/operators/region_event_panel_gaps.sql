WITH {facts}, {panel},
seen AS (
  SELECT region, event, bool_or(period = 'pre') AS in_pre, bool_or(period = 'pivot') AS in_pivot,
         bool_or(period = 'post') AS in_post, CAST(sum(entries) AS BIGINT) AS entries
  FROM periods WHERE region IS NOT NULL AND event IS NOT NULL
  GROUP BY region, event
)
SELECT * FROM seen WHERE NOT (in_pre AND in_pivot AND in_post)
