SELECT participant_id, name, sex, age, height_cm, weight_kg, team, code, edition, year, season, city, category, event,
       outcome, received_at, CAST(count(*) AS BIGINT) AS copies
FROM entries
GROUP BY ALL
HAVING count(*) >= 2
