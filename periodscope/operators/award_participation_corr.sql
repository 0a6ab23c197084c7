WITH {facts},
g AS (
  SELECT region, year, CAST(sum(gold + silver + bronze) AS DOUBLE) AS awards,
         CAST(count(DISTINCT participant_id) AS DOUBLE) AS participants
  FROM facts GROUP BY region, year
)
SELECT covar_samp(awards, participants) / nullif(stddev_samp(awards) * stddev_samp(participants), 0)
       AS corr_awards_participants
FROM g
