SELECT DISTINCT participant_id, name, sex, age, height_cm, weight_kg, team, code, edition, year, season, city, category,
       event, outcome, received_at
FROM entries
