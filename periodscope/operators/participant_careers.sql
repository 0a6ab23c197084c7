SELECT participant_id, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT edition) AS BIGINT) AS editions, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE outcome IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) AS awards
FROM entries GROUP BY participant_id
