WITH {facts}
SELECT participant_id, name, code, year, category, outcome, event FROM clean
