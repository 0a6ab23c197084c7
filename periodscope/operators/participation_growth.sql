WITH {facts}, {panel},
ath AS (SELECT region, entries_pre / 4.0 AS avg_pre, entries_pivot, entries_post / 4.0 AS avg_post FROM sized)
SELECT region, sum(avg_post / ((0.2::DOUBLE * entries_pivot + 0.8::DOUBLE * avg_pre) + 0.1::DOUBLE)) AS growth
FROM ath GROUP BY region ORDER BY growth DESC
