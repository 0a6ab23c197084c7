SELECT event, team_size, CAST(trunc(team_size) AS INTEGER) AS stored_size FROM team_sizes
