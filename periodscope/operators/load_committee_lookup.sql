SELECT CAST(code AS VARCHAR) AS code, CAST(region AS VARCHAR) AS region, CAST(notes AS VARCHAR) AS notes FROM committees
