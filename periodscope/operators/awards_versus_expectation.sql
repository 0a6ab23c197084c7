WITH {facts},
each_row AS (
  SELECT region, year, gold + silver + bronze AS awards, avg(gold + silver + bronze) OVER (PARTITION BY event, year) AS expected
  FROM facts WHERE year IS NOT NULL AND event IS NOT NULL
)
SELECT region, CASE WHEN year < 1988 THEN 'pre' WHEN year = 1988 THEN 'pivot' ELSE 'post' END AS period,
       count(*) AS entries, CAST(sum(awards) AS BIGINT) AS awards, sum(expected) AS expected_awards,
       sum(awards) / nullif(sum(expected), 0) AS ratio
FROM each_row GROUP BY ALL
