WITH hits AS (SELECT DISTINCT * FROM website_pageviews),
v AS (
  SELECT website_session_id, arg_min_null(pageview_url, website_pageview_id) AS landing_page,
         COUNT(DISTINCT website_pageview_id) AS n
  FROM hits GROUP BY website_session_id
)
SELECT landing_page, COUNT(*) AS total_sessions, COUNT(*) FILTER (WHERE n = 1) AS total_bounces
FROM v GROUP BY landing_page
