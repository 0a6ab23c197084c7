WITH {facts},
won AS (
  SELECT edition, event, team, outcome, count(DISTINCT participant_id) AS athletes
  FROM entries
  WHERE edition IN ('1972 Winter', '1976 Winter', '1980 Winter', '1984 Winter', '1988 Winter',
                    '1992 Winter', '1994 Winter', '1998 Winter', '2002 Winter')
    AND event IS NOT NULL AND team IS NOT NULL AND outcome IN ('Gold', 'Silver', 'Bronze')
  GROUP BY ALL
)
SELECT event, count(*) AS awarded_teams, median(athletes) AS measured_size,
       (SELECT max(CAST(trunc(s.team_size) AS INTEGER)) FROM team_sizes s WHERE s.event = won.event) AS listed_size
FROM won GROUP BY event
