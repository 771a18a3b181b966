WITH timeline AS (
    SELECT user_id, h.*,
           h.created_at - LAG(h.created_at) OVER (
               PARTITION BY user_id ORDER BY h.created_at, website_pageview_id) AS pause
    FROM (SELECT DISTINCT * FROM website_pageviews) h
    JOIN website_sessions USING (website_session_id)
), numbered AS (
    SELECT *, COUNT(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY created_at, website_pageview_id) AS visit
    FROM timeline
)
SELECT user_id, MIN(created_at) AS visit_start, MAX(created_at) AS visit_end,
       FIRST(pageview_url ORDER BY website_pageview_id) AS landing_page,
       COUNT(*) AS pageviews, COUNT(DISTINCT website_session_id) AS recorded_visits
FROM numbered
GROUP BY user_id, visit
