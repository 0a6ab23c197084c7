WITH {facts}
SELECT region, CAST(count(*) AS BIGINT) AS participants
FROM (SELECT DISTINCT participant_id, region FROM facts) pairs
GROUP BY region
