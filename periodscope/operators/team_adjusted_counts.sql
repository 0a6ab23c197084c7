WITH {facts}, {panel},
one AS (SELECT event, max(team_size) AS team_size FROM sizes GROUP BY event),
p AS (SELECT pn.*, CAST(coalesce(o.team_size, 1) AS DOUBLE) AS sz FROM panel pn LEFT JOIN one o ON pn.event = o.event)
SELECT region, category, event, awards_pre / sz AS awards_pre, entries_pre / sz AS entries_pre,
       awards_pivot / sz AS awards_pivot, entries_pivot / sz AS entries_pivot,
       awards_post / sz AS awards_post, entries_post / sz AS entries_post
FROM p
