WITH {facts}, {panel}
SELECT region, category, event,
       CASE WHEN awards > 0 THEN ln(awards) END AS log_awards,
       CASE WHEN entries > 0 THEN ln(entries) END AS log_entries
FROM periods
