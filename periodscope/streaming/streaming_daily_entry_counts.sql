SELECT date_trunc('day', received_at) AS day_start, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE outcome IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) AS awards
FROM entries GROUP BY day_start
