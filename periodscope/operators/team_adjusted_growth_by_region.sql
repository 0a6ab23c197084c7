WITH {facts}, {panel},
one AS (SELECT event, max(team_size) AS team_size FROM sizes GROUP BY event),
p AS (SELECT pn.*, CAST(coalesce(o.team_size, 1) AS DOUBLE) AS sz FROM panel pn LEFT JOIN one o ON pn.event = o.event),
s AS (
  SELECT region, sum(awards_pre / sz) AS awards_pre, sum(entries_pre / sz) AS entries_pre,
         sum(awards_pivot / sz) AS awards_pivot, sum(entries_pivot / sz) AS entries_pivot,
         sum(awards_post / sz) AS awards_post, sum(entries_post / sz) AS entries_post
  FROM p GROUP BY region
)
SELECT *, awards_post / 4 - (0.8::DOUBLE * awards_pre / 4 + 0.2::DOUBLE * awards_pivot) AS award_growth
FROM s ORDER BY award_growth DESC
