WITH {facts}, {panel}
SELECT region, category, sum(rate_post / ((0.2::DOUBLE * rate_pivot + 0.8::DOUBLE * rate_pre) + 0.0001::DOUBLE) - 1) AS growth
FROM rates
WHERE region IN (SELECT member_region FROM study_groups WHERE group_name = 'cohort')
GROUP BY region, category ORDER BY growth DESC
