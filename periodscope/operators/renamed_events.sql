WITH rows AS (SELECT DISTINCT participant_id, event, year FROM entries WHERE event IS NOT NULL AND year IS NOT NULL),
events AS (SELECT event, max(year) AS last_year, min(year) AS first_year FROM rows GROUP BY event),
later AS (
  SELECT DISTINCT o.event AS old_event, n.event AS new_event, o.participant_id
  FROM rows o JOIN events e ON o.event = e.event
  JOIN rows n ON n.participant_id = o.participant_id AND n.event <> o.event AND n.year > e.last_year
),
came_back AS (SELECT old_event, count(DISTINCT participant_id) AS returning FROM later GROUP BY old_event)
SELECT l.old_event, l.new_event, o.last_year, n.first_year AS new_first_year, any_value(r.returning) AS returning,
       count(*) AS moved, count(*) / any_value(r.returning) AS share
FROM later l JOIN came_back r ON l.old_event = r.old_event
JOIN events o ON l.old_event = o.event JOIN events n ON l.new_event = n.event
GROUP BY l.old_event, l.new_event, o.last_year, n.first_year
