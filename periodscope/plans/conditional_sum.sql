WITH {facts}
SELECT region, CAST(count(*) FILTER (WHERE year = 1972) AS BIGINT) AS rows_first,
       CAST(count(*) FILTER (WHERE year = 1988) AS BIGINT) AS rows_mid,
       CAST(count(*) FILTER (WHERE year = 2002) AS BIGINT) AS rows_last
FROM facts GROUP BY region
