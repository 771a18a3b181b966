WITH win AS (
  SELECT (SELECT MIN(created_at) FROM website_pageviews WHERE pageview_url = '/billing-2') AS t0,
         (SELECT MAX(created_at) FROM website_pageviews WHERE pageview_url = '/billing') AS t1
),
visits AS (
  SELECT website_session_id,
         bool_or(pageview_url = '/billing') AS saw_old,
         bool_or(pageview_url = '/billing-2') AS saw_new,
         bool_or(pageview_url = '/thank-you') AS saw_ty,
         arg_min(created_at, website_pageview_id)
           FILTER (WHERE pageview_url IN ('/billing', '/billing-2')) AS first_billing_at
  FROM website_pageviews
  GROUP BY website_session_id
),
counted AS (
  SELECT s.device_type, v.saw_old IS TRUE AS is_old, v.saw_ty IS TRUE AS done
  FROM visits v CROSS JOIN win LEFT JOIN website_sessions s USING (website_session_id)
  WHERE (saw_old IS TRUE) <> (saw_new IS TRUE)
    AND first_billing_at BETWEEN win.t0 AND win.t1
),
device AS (
  SELECT device_type, COUNT(*) AS n, AVG(done::INT) AS p,
         COUNT(*) FILTER (is_old) AS n0, AVG(done::INT) FILTER (is_old) AS p0,
         COUNT(*) FILTER (NOT is_old) AS n1, AVG(done::INT) FILTER (NOT is_old) AS p1
  FROM counted GROUP BY device_type
),
page AS (
  SELECT device_type, is_old, COUNT(*) AS sessions, COUNT(*) FILTER (done) AS completed
  FROM counted GROUP BY device_type, is_old
)
SELECT page.device_type, CASE WHEN is_old THEN '/billing' ELSE '/billing-2' END AS billing_page,
       sessions, completed, CAST(CAST((2 * CAST(completed AS HUGEINT) * 10000 + sessions) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS completion_pct,
       CASE WHEN n0 > 0 AND n1 > 0 AND p > 0 AND p < 1
            THEN (p1 - p0) / sqrt(p * (1 - p) * (1.0::DOUBLE / n0 + 1.0::DOUBLE / n1)) END AS z_completion
FROM page JOIN device ON page.device_type IS NOT DISTINCT FROM device.device_type
