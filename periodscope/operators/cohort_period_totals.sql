WITH {facts}, {panel}
SELECT CAST(sum(awards_pre) AS BIGINT) AS awards_pre, CAST(sum(entries_pre) AS BIGINT) AS entries_pre,
       CAST(sum(awards_pivot) AS BIGINT) AS awards_pivot, CAST(sum(entries_pivot) AS BIGINT) AS entries_pivot,
       CAST(sum(awards_post) AS BIGINT) AS awards_post, CAST(sum(entries_post) AS BIGINT) AS entries_post
FROM panel
WHERE region IN (SELECT member_region FROM study_groups WHERE group_name = 'cohort')
