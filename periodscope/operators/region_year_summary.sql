WITH {facts}
SELECT region, year, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT participant_id) AS BIGINT) AS participants,
       CAST(sum(gold + silver + bronze) AS BIGINT) AS awards
FROM facts GROUP BY region, year
