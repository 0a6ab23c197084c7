WITH {facts}, {panel}
SELECT region, category, event, 0.2::DOUBLE * rate_pivot + 0.8::DOUBLE * rate_pre AS baseline,
       rate_post / ((0.2::DOUBLE * rate_pivot + 0.8::DOUBLE * rate_pre) + 0.0001::DOUBLE) - 1 AS relative_growth,
       rate_post - (0.2::DOUBLE * rate_pivot + 0.8::DOUBLE * rate_pre) AS change
FROM rates
