SELECT code, coalesce(region, '') AS region, coalesce(region, code) AS label FROM committees
