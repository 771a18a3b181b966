WITH hits AS (SELECT DISTINCT CAST(created_at AS DATE) AS hit_date, pageview_url,
                     website_pageview_id, website_session_id
              FROM website_pageviews)
SELECT hit_date, pageview_url, COUNT(DISTINCT website_pageview_id) AS hits,
       COUNT(DISTINCT website_session_id) AS sessions, MAX(website_pageview_id) AS last_hit_id
FROM hits GROUP BY hit_date, pageview_url
