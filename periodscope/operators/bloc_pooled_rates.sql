WITH {facts}, {panel}
SELECT region, category, sum(awards_pre) / sum(entries_pre) AS rate_pre, sum(awards_pivot) / sum(entries_pivot) AS rate_pivot,
       sum(awards_post) / sum(entries_post) AS rate_post
FROM sized
WHERE region IN (SELECT label FROM study_groups WHERE group_name = 'bloc')
GROUP BY region, category
