WITH {facts}, {panel},
ag AS (
  SELECT region, sum(rate_post) - (0.8::DOUBLE * sum(rate_pre) + 0.2::DOUBLE * sum(rate_pivot)) AS award_growth
  FROM rates GROUP BY region
),
pg AS (
  SELECT region, sum((entries_post / 4.0) / ((0.2::DOUBLE * entries_pivot + 0.8::DOUBLE * (entries_pre / 4.0)) + 0.1::DOUBLE))
         AS participation_growth
  FROM sized GROUP BY region
),
j AS (SELECT ag.region, ag.award_growth, pg.participation_growth FROM ag JOIN pg ON ag.region = pg.region)
SELECT region, award_growth,
       CAST(1 + (SELECT count(*) FROM j j2 WHERE round(j2.award_growth, 11) > round(j.award_growth, 11)) AS INTEGER) AS award_rank,
       participation_growth,
       CAST(1 + (SELECT count(*) FROM j j2 WHERE round(j2.participation_growth, 11) > round(j.participation_growth, 11)) AS INTEGER) AS participation_rank
FROM j
