WITH data AS (
  SELECT file_name, line_no, received_at, regexp_replace(line, '\r$', '') AS text
  FROM entry_lines
  WHERE line_no > 1
),
shaped AS (
  SELECT *
  FROM data
  WHERE text <> ''
    AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
),
fields AS (
  SELECT file_name, line_no, received_at,
         list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, 'NA')
         ) AS v
  FROM shaped
),
valid AS (
  SELECT *
  FROM fields
  WHERE len(v) = 15
    AND (v[1] IS NULL OR (regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL))
    AND (v[4] IS NULL OR (regexp_full_match(v[4], '[+-]?[0-9]+') AND TRY_CAST(v[4] AS INTEGER) IS NOT NULL))
    AND (v[10] IS NULL OR (regexp_full_match(v[10], '[+-]?[0-9]+') AND TRY_CAST(v[10] AS INTEGER) IS NOT NULL))
    AND (v[5] IS NULL OR regexp_full_match(v[5], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
    AND (v[6] IS NULL OR regexp_full_match(v[6], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
)
SELECT CAST(v[1] AS BIGINT) AS participant_id, v[2] AS name, v[3] AS sex, CAST(v[4] AS INTEGER) AS age,
       CAST(v[5] AS DOUBLE) AS height_cm, CAST(v[6] AS DOUBLE) AS weight_kg, v[7] AS team, v[8] AS code,
       v[9] AS edition, CAST(v[10] AS INTEGER) AS year, v[11] AS season, v[12] AS city, v[13] AS category,
       v[14] AS event, v[15] AS outcome, file_name, CAST(line_no AS BIGINT) AS line_no, received_at
FROM valid
