WITH {facts}, {panel}
SELECT event, region, category, awards_pre, entries_pre, awards_pivot, entries_pivot, awards_post, entries_post, team_size
FROM sized
