WITH hits AS (
  SELECT DISTINCT website_session_id, website_pageview_id, pageview_url
  FROM website_pageviews WHERE pageview_url IS NOT NULL
),
moves AS (
  SELECT pageview_url AS from_url,
         COALESCE(LEAD(pageview_url) OVER (PARTITION BY website_session_id
                                           ORDER BY website_pageview_id), 'exit') AS to_url
  FROM hits
)
SELECT from_url, to_url, COUNT(*) AS transitions FROM moves GROUP BY from_url, to_url
