SELECT edition, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT participant_id) AS BIGINT) AS participants,
       CAST(count(DISTINCT code) AS BIGINT) AS codes, CAST(count(DISTINCT event) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE outcome IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) AS awards
FROM entries WHERE edition IS NOT NULL
GROUP BY edition ORDER BY edition
