WITH {facts}, {panel}
SELECT region, category, event, awards_pre, entries_pre, awards_pivot, entries_pivot, awards_post, entries_post
FROM panel
