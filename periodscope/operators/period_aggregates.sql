WITH {facts}, {panel}
SELECT region, category, event, period, awards, entries FROM periods
