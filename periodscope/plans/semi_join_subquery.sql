WITH {facts},
board AS (SELECT region, sum(gold + silver + bronze) AS total FROM facts WHERE gold + silver + bronze > 0 GROUP BY region),
leaders AS (SELECT region FROM board ORDER BY total DESC, region ASC NULLS LAST LIMIT 10)
SELECT participant_id, name, code, year, category, event, gold, silver, bronze, region FROM facts
WHERE region IN (SELECT region FROM leaders)
