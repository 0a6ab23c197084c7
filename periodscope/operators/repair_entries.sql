WITH people AS (
  SELECT participant_id,
         CASE WHEN count(DISTINCT name) = 1 THEN min(name) END AS only_name,
         CASE WHEN count(DISTINCT code) = 1 THEN min(code) END AS only_code
  FROM entries GROUP BY participant_id
),
events AS (
  SELECT event, CASE WHEN count(DISTINCT category) = 1 THEN min(category) END AS only_category
  FROM entries GROUP BY event
),
fixed AS (
  SELECT e.*,
         coalesce(e.name, p.only_name) AS new_name,
         coalesce(e.code, p.only_code) AS new_code,
         coalesce(e.edition, CAST(e.year AS VARCHAR) || ' ' || e.season) AS new_edition,
         coalesce(e.year, CASE WHEN regexp_matches(e.edition, '^[0-9]{4}') THEN CAST(left(e.edition, 4) AS INTEGER) END) AS new_year,
         coalesce(e.category, v.only_category) AS new_category,
         CASE lower(trim(e.outcome, ' ')) WHEN 'gold' THEN 'Gold' WHEN 'silver' THEN 'Silver' WHEN 'bronze' THEN 'Bronze'
              WHEN 'na' THEN 'NA' ELSE e.outcome END AS new_outcome
  FROM entries e
  LEFT JOIN people p ON e.participant_id = p.participant_id
  LEFT JOIN events v ON e.event = v.event
)
SELECT participant_id, new_name AS name, sex, age, height_cm, weight_kg, team, new_code AS code, new_edition AS edition,
       new_year AS year, season, city, new_category AS category, event, new_outcome AS outcome, received_at,
       list_filter([CASE WHEN new_name IS DISTINCT FROM name THEN 'name' END,
                    CASE WHEN new_code IS DISTINCT FROM code THEN 'code' END,
                    CASE WHEN new_edition IS DISTINCT FROM edition THEN 'edition' END,
                    CASE WHEN new_year IS DISTINCT FROM year THEN 'year' END,
                    CASE WHEN new_category IS DISTINCT FROM category THEN 'category' END,
                    CASE WHEN new_outcome IS DISTINCT FROM outcome THEN 'outcome' END], lambda x: x IS NOT NULL) AS repaired
FROM fixed
