WITH {facts}
SELECT region, CAST(count(code) AS BIGINT) AS codes FROM facts GROUP BY region
