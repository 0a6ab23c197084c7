WITH {facts}
SELECT region, CAST(sum(gold + silver + bronze) AS BIGINT) AS total_awards
FROM facts
WHERE gold + silver + bronze > 0
GROUP BY region
ORDER BY total_awards DESC
