WITH {facts}, {panel}
SELECT region, category, sum(rate_pre) + sum(rate_pivot) AS pre_score, sum(rate_post) AS post_score,
       sum(rate_post) - (0.8::DOUBLE * sum(rate_pre) + 0.2::DOUBLE * sum(rate_pivot)) AS growth
FROM rates GROUP BY region, category ORDER BY growth DESC
