WITH {facts},
careers AS (SELECT participant_id, min(year) AS first_year, max(year) AS last_year FROM entries GROUP BY participant_id)
SELECT region, year, count(DISTINCT participant_id) AS participants,
       count(DISTINCT participant_id) FILTER (first_year = year) AS newcomers,
       count(DISTINCT participant_id) FILTER (first_year < year) AS returning,
       count(DISTINCT participant_id) FILTER (last_year = year) AS leavers
FROM facts JOIN careers USING (participant_id) WHERE year IS NOT NULL GROUP BY region, year
