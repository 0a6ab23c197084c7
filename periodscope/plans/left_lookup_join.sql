WITH {facts}
SELECT cl.participant_id, cl.code, cl.year, c.region FROM clean cl LEFT JOIN committees c ON cl.code = c.code
