WITH {facts}, {panel},
detected AS (
  SELECT DISTINCT event FROM (
    SELECT category, event, year, sum(gold) AS golds FROM facts GROUP BY category, event, year
  ) WHERE golds > 1 AND event IS NOT NULL
),
listed AS (SELECT event, list_sort(list(DISTINCT team_size)) AS sizes FROM sizes WHERE event IS NOT NULL GROUP BY event),
keys AS (SELECT event FROM detected UNION SELECT event FROM listed)
SELECT k.event,
       k.event IN (SELECT event FROM detected) AS detected,
       coalesce(l.sizes, CAST([] AS INTEGER[])) AS sizes,
       k.event IN (SELECT event FROM facts WHERE event IS NOT NULL) AS in_facts
FROM keys k LEFT JOIN listed l ON k.event = l.event
