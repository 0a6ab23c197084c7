SELECT event, CAST(trunc(team_size) AS INTEGER) AS team_size FROM team_sizes
