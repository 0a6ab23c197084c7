WITH bloc AS (
  SELECT member_region, min(label) AS bloc_label FROM study_groups WHERE group_name = 'bloc' GROUP BY member_region
),
lookup AS (
  SELECT c.code, coalesce(b.bloc_label, c.region) AS region
  FROM committees c LEFT JOIN bloc b ON c.region = b.member_region
),
rows AS (
  SELECT e.edition, l.region,
         CASE WHEN e.outcome = 'Gold' THEN 1 ELSE 0 END AS gold,
         CASE WHEN e.outcome = 'Silver' THEN 1 ELSE 0 END AS silver,
         CASE WHEN e.outcome = 'Bronze' THEN 1 ELSE 0 END AS bronze
  FROM entries e LEFT JOIN lookup l ON e.code = l.code
  WHERE e.edition IS NOT NULL
)
SELECT edition, region, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
       CAST(sum(bronze) AS BIGINT) AS bronze, CAST(sum(gold + silver + bronze) AS BIGINT) AS total
FROM rows
GROUP BY edition, region
HAVING sum(gold + silver + bronze) > 0
ORDER BY edition, gold DESC, silver DESC, bronze DESC, region
