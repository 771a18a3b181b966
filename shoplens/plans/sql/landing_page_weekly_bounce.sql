WITH 
  hits AS (SELECT DISTINCT * FROM website_pageviews)
,
per_visit AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id,
         COUNT(DISTINCT website_pageview_id) AS n_hits
  FROM hits GROUP BY website_session_id
),
landing AS (
  SELECT DISTINCT v.website_session_id, v.n_hits, h.pageview_url AS landing_page,
         CAST(date_trunc('week', h.created_at) AS DATE) AS week_start
  FROM per_visit v
  JOIN hits h ON h.website_session_id = v.website_session_id AND h.website_pageview_id = v.first_id
),
weekly AS (
  SELECT week_start, landing_page, COUNT(*) AS sessions,
         COUNT(*) FILTER (WHERE n_hits = 1) AS bounces
  FROM landing GROUP BY week_start, landing_page
)
SELECT week_start, landing_page, sessions, bounces, CAST(CAST((2 * CAST(bounces AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS bounce_pct
FROM weekly
