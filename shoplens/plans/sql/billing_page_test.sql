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
  SELECT CASE WHEN saw_old THEN '/billing' ELSE '/billing-2' END AS billing_page, saw_ty
  FROM visits, win
  WHERE (saw_old IS TRUE) <> (saw_new IS TRUE)
    AND first_billing_at BETWEEN win.t0 AND win.t1
),
per_page AS (
  SELECT billing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE saw_ty) AS completed
  FROM counted GROUP BY billing_page
)
SELECT billing_page, sessions, completed, CAST(CAST((2 * CAST(completed AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS completion_pct
FROM per_page
