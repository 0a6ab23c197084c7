WITH {facts}, {panel}
SELECT region, sum(rate_post / ((0.2::DOUBLE * rate_pivot + 0.8::DOUBLE * rate_pre) + 0.0001::DOUBLE) - 1) AS growth
FROM rates
WHERE region IN (SELECT label FROM study_groups WHERE group_name = 'bloc')
GROUP BY region ORDER BY growth DESC
