WITH data AS (
  SELECT file_name, line_no, line, received_at, regexp_replace(line, '\r$', '') AS text
  FROM entry_lines
  WHERE line_no > 1
),
shaped AS (
  SELECT *,
         length(text) - length(replace(text, '"', '')) AS quotes,
         regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS grammar_ok
  FROM data
  WHERE text <> ''
),
fields AS (
  SELECT *,
         CASE WHEN grammar_ok THEN list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, 'NA')
         ) END AS v
  FROM shaped
),
checked AS (
  SELECT file_name, line_no, line, received_at,
         CASE
           WHEN quotes % 2 = 1 THEN 'unclosed quote'
           WHEN NOT grammar_ok THEN 'misplaced quote'
           WHEN len(v) <> 15 THEN 'wrong number of fields'
           WHEN v[1] IS NOT NULL AND (NOT regexp_full_match(v[1], '[+-]?[0-9]+') OR TRY_CAST(v[1] AS BIGINT) IS NULL)
             THEN 'participant_id is not an integer'
           WHEN v[4] IS NOT NULL AND (NOT regexp_full_match(v[4], '[+-]?[0-9]+') OR TRY_CAST(v[4] AS INTEGER) IS NULL)
             THEN 'age is not an integer'
           WHEN v[10] IS NOT NULL AND (NOT regexp_full_match(v[10], '[+-]?[0-9]+') OR TRY_CAST(v[10] AS INTEGER) IS NULL)
             THEN 'year is not an integer'
           WHEN v[5] IS NOT NULL AND NOT regexp_full_match(v[5], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
             THEN 'height_cm is not a number'
           WHEN v[6] IS NOT NULL AND NOT regexp_full_match(v[6], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
             THEN 'weight_kg is not a number'
         END AS reason
  FROM fields
)
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, line, received_at, reason FROM checked WHERE reason IS NOT NULL
