WITH numbered AS (
  SELECT *, list_position(['Gold', 'Silver', 'Bronze'], outcome) AS tier FROM entries
),
teams AS (
  SELECT edition, event, team, tier, bool_or(participant_id % 50 = 0) AS lost
  FROM numbered
  WHERE edition IS NOT NULL AND event IS NOT NULL AND tier IS NOT NULL
  GROUP BY edition, event, team, tier
),
vacant AS (
  SELECT edition, event, tier FROM teams GROUP BY edition, event, tier HAVING bool_and(lost)
),
moved AS (
  SELECT t.edition, t.event, t.team, t.tier,
         CASE WHEN t.lost THEN 0
              ELSE t.tier - (SELECT count(*) FROM vacant v
                             WHERE v.edition = t.edition AND v.event = t.event AND v.tier < t.tier) END AS new_tier
  FROM teams t
),
bloc AS (
  SELECT member_region, min(label) AS bloc_label FROM study_groups WHERE group_name = 'bloc' GROUP BY member_region
),
lookup AS (
  SELECT c.code, coalesce(b.bloc_label, c.region) AS region
  FROM committees c LEFT JOIN bloc b ON c.region = b.member_region
),
medals AS (
  SELECT e.edition, l.region, e.tier, coalesce(m.new_tier, e.tier) AS new_tier
  FROM numbered e
  LEFT JOIN moved m ON e.edition = m.edition AND e.event = m.event AND e.team IS NOT DISTINCT FROM m.team AND e.tier = m.tier
  LEFT JOIN lookup l ON e.code = l.code
  WHERE e.edition IS NOT NULL AND e.tier IS NOT NULL
),
changes AS (
  SELECT edition, region,
         CAST(count(*) FILTER (new_tier = 1) - count(*) FILTER (tier = 1) AS BIGINT) AS gold_change,
         CAST(count(*) FILTER (new_tier = 2) - count(*) FILTER (tier = 2) AS BIGINT) AS silver_change,
         CAST(count(*) FILTER (new_tier = 3) - count(*) FILTER (tier = 3) AS BIGINT) AS bronze_change
  FROM medals GROUP BY edition, region
)
SELECT * FROM changes WHERE gold_change <> 0 OR silver_change <> 0 OR bronze_change <> 0
