clean AS (
  SELECT participant_id, name, code, year, category, outcome, event
  FROM entries
  WHERE edition IN ('1972 Winter', '1976 Winter', '1980 Winter', '1984 Winter', '1988 Winter',
                    '1992 Winter', '1994 Winter', '1998 Winter', '2002 Winter')
),
bloc AS (
  SELECT member_region, min(label) AS bloc_label
  FROM study_groups
  WHERE group_name = 'bloc'
  GROUP BY member_region
),
lookup AS (
  SELECT c.code, coalesce(b.bloc_label, c.region) AS region
  FROM committees c
  LEFT JOIN bloc b ON c.region = b.member_region
),
facts AS (
  SELECT cl.participant_id, cl.name, cl.code, cl.year, cl.category, cl.event,
         CASE WHEN cl.outcome = 'Gold' THEN 1 ELSE 0 END AS gold,
         CASE WHEN cl.outcome = 'Silver' THEN 1 ELSE 0 END AS silver,
         CASE WHEN cl.outcome = 'Bronze' THEN 1 ELSE 0 END AS bronze,
         l.region
  FROM clean cl
  LEFT JOIN lookup l ON cl.code = l.code
)
