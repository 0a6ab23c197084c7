SELECT code, CAST(count(*) AS BIGINT) AS times_listed,
       list_sort(coalesce(list(DISTINCT region) FILTER (WHERE region IS NOT NULL), CAST([] AS VARCHAR[]))) AS regions
FROM committees GROUP BY code HAVING count(*) > 1
