WITH {facts}, {panel},
once AS (
  SELECT region, awards_pre / entries_pre AS rate_pre, awards_pivot / entries_pivot AS rate_pivot,
         awards_post / entries_post AS rate_post
  FROM panel
)
SELECT region, sum(rate_pre) + sum(rate_pivot) AS pre_score, sum(rate_post) AS post_score,
       sum(rate_post) - (0.8::DOUBLE * sum(rate_pre) + 0.2::DOUBLE * sum(rate_pivot)) AS growth
FROM once GROUP BY region ORDER BY growth DESC
