WITH {facts}
SELECT region, year, CAST(sum(gold + silver + bronze) AS BIGINT) AS awards FROM facts GROUP BY region, year
