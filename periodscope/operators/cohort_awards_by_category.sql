WITH {facts}, {panel}
SELECT region, category, CAST(sum(awards_pre) AS BIGINT) AS awards_pre, CAST(sum(awards_pivot) AS BIGINT) AS awards_pivot,
       CAST(sum(awards_post) AS BIGINT) AS awards_post
FROM panel
WHERE region IN (SELECT member_region FROM study_groups WHERE group_name = 'cohort')
GROUP BY region, category
