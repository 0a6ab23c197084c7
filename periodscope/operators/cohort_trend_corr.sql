WITH {facts},
y AS (
  SELECT year, CAST(sum(gold + silver + bronze) AS DOUBLE) AS awards,
         CAST(count(DISTINCT participant_id) AS DOUBLE) AS participants
  FROM facts
  WHERE region IN (SELECT member_region FROM study_groups WHERE group_name = 'cohort')
  GROUP BY year
),
ya AS (SELECT CAST(year AS DOUBLE) AS x, awards AS y FROM y WHERE year IS NOT NULL),
yp AS (SELECT CAST(year AS DOUBLE) AS x, participants AS y FROM y WHERE year IS NOT NULL)
SELECT
  (SELECT covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) FROM ya) AS corr_year_awards,
  (SELECT covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) FROM yp) AS corr_year_participants,
  (SELECT covar_samp(awards, participants) / nullif(stddev_samp(awards) * stddev_samp(participants), 0) FROM y)
    AS corr_awards_participants
