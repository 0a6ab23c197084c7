WITH RECURSIVE {facts},
medals AS (
  SELECT DISTINCT participant_id AS pid, year, event, region,
         CASE WHEN gold = 1 THEN 'gold' WHEN silver = 1 THEN 'silver' WHEN bronze = 1 THEN 'bronze' END AS tier
  FROM facts
  WHERE region IS NOT NULL AND year IS NOT NULL AND event IS NOT NULL AND gold + silver + bronze > 0
),
links AS (
  SELECT DISTINCT m1.pid AS a, m2.pid AS b
  FROM medals m1
  JOIN medals m2 ON m1.year = m2.year AND m1.event = m2.event AND m1.region = m2.region AND m1.tier = m2.tier
  WHERE m1.pid <> m2.pid
),
reach(node, label) AS (
  SELECT a, a FROM links
  UNION
  SELECT l.b, r.label FROM reach r JOIN links l ON r.node = l.a
),
squads AS (SELECT node, min(label) AS squad_id FROM reach GROUP BY node)
SELECT node AS participant_id, squad_id, CAST(count(*) OVER (PARTITION BY squad_id) AS BIGINT) AS squad_size
FROM squads
