WITH {facts}, {panel}
SELECT event, team_size FROM den
