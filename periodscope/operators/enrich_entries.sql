WITH {facts}
SELECT participant_id, name, code, year, category, event, gold, silver, bronze, region FROM facts
