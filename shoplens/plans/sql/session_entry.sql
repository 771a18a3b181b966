SELECT website_session_id, website_pageview_id, pageview_url, count(*) OVER visit,
       (count(*) OVER visit = 1)::INT
FROM website_pageviews
WINDOW visit AS (PARTITION BY website_session_id)
QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) = 1
