SELECT code, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE edition IN ('1972 Winter', '1976 Winter', '1980 Winter', '1984 Winter', '1988 Winter',
                                              '1992 Winter', '1994 Winter', '1998 Winter', '2002 Winter')) AS BIGINT)
         AS studied_entries
FROM entries
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM committees WHERE code IS NOT NULL)
GROUP BY code ORDER BY entries DESC
