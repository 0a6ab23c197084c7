WITH c AS (
  SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM entries)) AS distinct_rows,
         count(*) FILTER (WHERE outcome IS NOT NULL AND outcome NOT IN ('Gold', 'Silver', 'Bronze', 'NA')) AS stray,
         count(*) FILTER (WHERE participant_id IS NULL) AS participant_id, count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE sex IS NULL) AS sex, count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE height_cm IS NULL) AS height_cm, count(*) FILTER (WHERE weight_kg IS NULL) AS weight_kg,
         count(*) FILTER (WHERE team IS NULL) AS team, count(*) FILTER (WHERE code IS NULL) AS code,
         count(*) FILTER (WHERE edition IS NULL) AS edition, count(*) FILTER (WHERE year IS NULL) AS year,
         count(*) FILTER (WHERE season IS NULL) AS season, count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE event IS NULL) AS event,
         count(*) FILTER (WHERE outcome IS NULL) AS outcome, count(*) FILTER (WHERE received_at IS NULL) AS received_at
  FROM entries
),
u AS (
  UNPIVOT (SELECT participant_id, name, sex, age, height_cm, weight_kg, team, code, edition, year, season, city,
                  category, event, outcome, received_at FROM c)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
SELECT u.column_name, CAST(c.rows AS BIGINT) AS rows, CAST(u.nulls AS BIGINT) AS nulls,
       CAST(c.rows - c.distinct_rows AS BIGINT) AS repeated_rows, CAST(c.stray AS BIGINT) AS stray_outcomes
FROM u CROSS JOIN c
