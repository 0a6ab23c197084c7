WITH {facts}
SELECT region, CAST(count(DISTINCT participant_id) AS BIGINT) AS distinct_participant_id,
       CAST(sum(gold + silver + bronze) AS BIGINT) AS total
FROM facts GROUP BY region
