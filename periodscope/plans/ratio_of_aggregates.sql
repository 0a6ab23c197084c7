WITH {facts}, {panel}
SELECT category, sum(awards) / nullif(sum(entries), 0) AS awards_per_entry FROM periods GROUP BY category
