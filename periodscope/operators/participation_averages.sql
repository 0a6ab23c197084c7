WITH {facts}, {panel}
SELECT region, category, event, entries_pre / 4.0 AS avg_pre, entries_pivot, entries_post / 4.0 AS avg_post FROM sized
