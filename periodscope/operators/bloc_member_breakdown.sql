WITH {facts}, {panel},
own AS (
  SELECT cl.year, cl.category, cl.event, l.region,
         (CASE WHEN cl.outcome = 'Gold' THEN 1 ELSE 0 END) + (CASE WHEN cl.outcome = 'Silver' THEN 1 ELSE 0 END)
           + (CASE WHEN cl.outcome = 'Bronze' THEN 1 ELSE 0 END) AS aw
  FROM clean cl LEFT JOIN committees l ON cl.code = l.code
),
own_den AS (
  SELECT DISTINCT e.event, coalesce(s.team_size, 1) AS team_size
  FROM (SELECT DISTINCT event FROM own) e LEFT JOIN sizes s ON e.event = s.event
),
agg AS (
  SELECT region, category, event,
         CASE WHEN year < 1988 THEN 'pre' WHEN year = 1988 THEN 'pivot' ELSE 'post' END AS period,
         sum(aw) AS awards, count(*) AS entries
  FROM own WHERE year IS NOT NULL GROUP BY region, category, event, period
),
own_rates AS (
  SELECT v.region, p.awards / p.entries AS rate_pre, v.awards / v.entries AS rate_pivot, q.awards / q.entries AS rate_post
  FROM agg v
  JOIN agg p ON v.region = p.region AND v.event = p.event AND p.period = 'pre'
  JOIN agg q ON v.region = q.region AND v.event = q.event AND q.period = 'post'
  JOIN own_den d ON v.event = d.event
  WHERE v.period = 'pivot'
)
SELECT region, sum(rate_pre) + sum(rate_pivot) AS pre_score, sum(rate_post) AS post_score,
       sum(rate_post) - (0.8::DOUBLE * sum(rate_pre) + 0.2::DOUBLE * sum(rate_pivot)) AS growth,
       sum(rate_post / ((0.2::DOUBLE * rate_pivot + 0.8::DOUBLE * rate_pre) + 0.0001::DOUBLE) - 1) AS relative_growth
FROM own_rates
WHERE region IN (SELECT member_region FROM study_groups WHERE group_name = 'bloc')
GROUP BY region ORDER BY growth DESC
