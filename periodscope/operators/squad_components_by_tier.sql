WITH RECURSIVE {facts},
medals AS (
  SELECT DISTINCT participant_id AS pid, year, event, region,
         CASE WHEN gold = 1 THEN 'Gold' WHEN silver = 1 THEN 'Silver' WHEN bronze = 1 THEN 'Bronze' END AS tier
  FROM facts
  WHERE region IS NOT NULL AND year IS NOT NULL AND event IS NOT NULL AND gold + silver + bronze > 0
),
links AS (
  SELECT DISTINCT tier, year, event, m1.pid AS a, m2.pid AS b
  FROM medals m1 JOIN medals m2 USING (year, event, region, tier)
  WHERE m1.pid <> m2.pid
),
reach(tier, node, label) AS (
  SELECT tier, a, a FROM links
  UNION
  SELECT l.tier, l.b, r.label FROM reach r JOIN links l ON r.node = l.a AND r.tier = l.tier
),
squads AS (SELECT tier, node, min(label) AS squad_id FROM reach GROUP BY tier, node),
shared AS (
  SELECT s.tier, s.squad_id, count(DISTINCT (l.year, l.event)) AS podiums
  FROM squads s JOIN links l ON l.tier = s.tier AND l.a = s.node
  GROUP BY s.tier, s.squad_id
)
SELECT s.tier, s.node AS participant_id, s.squad_id,
       count(*) OVER (PARTITION BY s.tier, s.squad_id) AS squad_size, shared.podiums
FROM squads s JOIN shared ON shared.tier = s.tier AND shared.squad_id = s.squad_id
