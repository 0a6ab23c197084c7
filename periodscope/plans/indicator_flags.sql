SELECT participant_id, outcome, CASE WHEN outcome = 'Gold' THEN 1 ELSE 0 END AS gold,
       CASE WHEN outcome = 'Silver' THEN 1 ELSE 0 END AS silver, CASE WHEN outcome = 'Bronze' THEN 1 ELSE 0 END AS bronze
FROM entries
