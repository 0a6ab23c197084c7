WITH {facts}
SELECT category, event, year, CAST(sum(gold) AS BIGINT) AS golds FROM facts GROUP BY category, event, year HAVING sum(gold) > 1
