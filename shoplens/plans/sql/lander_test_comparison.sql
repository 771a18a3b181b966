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
         h.created_at AS landing_at
  FROM per_visit v
  JOIN hits h ON h.website_session_id = v.website_session_id AND h.website_pageview_id = v.first_id
),
test_start AS (SELECT MIN(landing_at) AS t0 FROM landing WHERE landing_page = '/lander-1'),
counted AS (
  SELECT l.*, EXISTS (SELECT 1 FROM shop_orders o
                      WHERE o.website_session_id = l.website_session_id) AS ordered
  FROM landing l, test_start
  WHERE l.landing_page IN ('/home', '/lander-1') AND l.landing_at >= test_start.t0
),
per_page AS (
  SELECT landing_page, COUNT(*) AS sessions,
         COUNT(*) FILTER (WHERE n_hits = 1) AS bounces,
         COUNT(*) FILTER (WHERE ordered) AS converted
  FROM counted GROUP BY landing_page
),
pair AS (
  SELECT MAX(CASE WHEN landing_page = '/home' THEN sessions END)::DOUBLE AS n0,
         MAX(CASE WHEN landing_page = '/home' THEN converted END)::DOUBLE AS c0,
         MAX(CASE WHEN landing_page = '/lander-1' THEN sessions END)::DOUBLE AS n1,
         MAX(CASE WHEN landing_page = '/lander-1' THEN converted END)::DOUBLE AS c1
  FROM per_page
),
z AS (
  SELECT CASE WHEN n0 > 0 AND n1 > 0
                   AND ((c0 + c1) / (n0 + n1)) * (1 - (c0 + c1) / (n0 + n1)) > 0
              THEN (c1 / n1 - c0 / n0)
                   / sqrt(((c0 + c1) / (n0 + n1)) * (1 - (c0 + c1) / (n0 + n1)) * (1 / n0 + 1 / n1))
         END AS z_conversion
  FROM pair
)
SELECT landing_page, sessions, bounces, converted,
       CAST(CAST((2 * CAST(bounces AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS bounce_pct,
       CAST(CAST((2 * CAST(converted AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_pct,
       z.z_conversion
FROM per_page, z
