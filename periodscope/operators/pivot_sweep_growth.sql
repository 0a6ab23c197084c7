WITH {facts}, {panel},
pivots AS (SELECT unnest([1976, 1980, 1984, 1988, 1992, 1994, 1998]) AS pivot_year),
labelled AS (
  SELECT pv.pivot_year, f.region, f.category, f.event,
         CASE WHEN f.year < pv.pivot_year THEN 'pre' WHEN f.year = pv.pivot_year THEN 'pivot' ELSE 'post' END AS period,
         f.gold + f.silver + f.bronze AS aw
  FROM facts f CROSS JOIN pivots pv WHERE f.year IS NOT NULL
),
agg AS (
  SELECT pivot_year, region, category, event, period, sum(aw) AS awards, count(*) AS entries
  FROM labelled GROUP BY pivot_year, region, category, event, period
),
sw_panel AS (
  SELECT v.pivot_year, v.region, v.category, v.event,
         p.awards / p.entries AS rate_pre, v.awards / v.entries AS rate_pivot, q.awards / q.entries AS rate_post
  FROM agg v
  JOIN agg p ON v.pivot_year = p.pivot_year AND v.region = p.region AND v.event = p.event AND p.period = 'pre'
  JOIN agg q ON v.pivot_year = q.pivot_year AND v.region = q.region AND v.event = q.event AND q.period = 'post'
  WHERE v.period = 'pivot'
),
sw_rates AS (SELECT s.* FROM sw_panel s JOIN den d ON s.event = d.event)
SELECT CAST(pivot_year AS INTEGER) AS pivot_year, region, sum(rate_pre) + sum(rate_pivot) AS pre_score,
       sum(rate_post) AS post_score,
       sum(rate_post) - (0.8::DOUBLE * sum(rate_pre) + 0.2::DOUBLE * sum(rate_pivot)) AS growth
FROM sw_rates GROUP BY pivot_year, region
