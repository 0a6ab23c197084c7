WITH {facts}
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(sum(gold + silver + bronze) AS BIGINT) AS awards, avg(year) AS mean_year FROM facts
