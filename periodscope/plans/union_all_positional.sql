WITH {facts}, {panel}
SELECT region, category, event, awards AS awards_pre, entries AS entries_pre FROM periods
