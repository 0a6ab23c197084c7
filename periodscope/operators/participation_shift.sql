WITH {facts}, {panel}
SELECT region, CAST(sum(entries_pre) + sum(entries_pivot) AS BIGINT) AS entries_through_pivot,
       CAST(sum(entries_pivot) AS BIGINT) AS entries_pivot, CAST(sum(entries_post) AS BIGINT) AS entries_post,
       1 - (0.8::DOUBLE * sum(entries_pre) + 0.2::DOUBLE * sum(entries_pivot)) / sum(entries_post) AS shift
FROM sized GROUP BY region ORDER BY shift
