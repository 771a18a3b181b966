SELECT
  (SELECT COUNT(*) FROM website_sessions) AS sessions,
  (SELECT COUNT(*) FROM website_sessions ws
   WHERE NOT EXISTS (SELECT 1 FROM website_pageviews wp
                     WHERE wp.website_session_id = ws.website_session_id)) AS sessions_without_hits,
  (SELECT COUNT(DISTINCT website_session_id) FROM website_pageviews) AS hit_sessions,
  (SELECT COUNT(DISTINCT website_session_id) FROM website_pageviews wp
   WHERE NOT EXISTS (SELECT 1 FROM website_sessions ws
                     WHERE ws.website_session_id = wp.website_session_id)) AS unknown_hit_sessions,
  (SELECT COUNT(*) FROM website_pageviews) AS hit_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews)) AS distinct_hits,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews) WHERE pageview_url IS NULL)
    AS null_url_hits
