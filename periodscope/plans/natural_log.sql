WITH {facts}, {panel}
SELECT region, category, event, period, CASE WHEN awards > 0 THEN ln(awards) END AS log_awards FROM periods
