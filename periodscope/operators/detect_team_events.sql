WITH {facts}
SELECT DISTINCT event FROM (
  SELECT category, event, year, sum(gold) AS golds FROM facts GROUP BY category, event, year
) WHERE golds > 1
