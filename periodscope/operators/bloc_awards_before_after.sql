WITH {facts}, {panel}
SELECT region, category, CAST(sum(awards_pre) + sum(awards_pivot) AS BIGINT) AS awards_through_pivot,
       CAST(sum(awards_post) AS BIGINT) AS awards_post
FROM sized
WHERE region IN (SELECT label FROM study_groups WHERE group_name = 'bloc')
GROUP BY region, category ORDER BY category
