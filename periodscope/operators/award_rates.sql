WITH {facts}, {panel}
SELECT region, category, event, rate_pre, rate_pivot, rate_post FROM rates
