WITH files AS (
  SELECT file_name, min(received_at) AS delivered, CAST(count(*) AS BIGINT) AS lines,
         list(line ORDER BY line_no) AS content
  FROM entry_lines
  GROUP BY file_name
),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY delivered, file_name) AS original_file
  FROM files
)
SELECT file_name, original_file, lines FROM ranked WHERE file_name <> original_file
