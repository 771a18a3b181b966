SELECT pageview_url, CAST(COUNT(*) AS DOUBLE) AS hits
FROM website_pageviews WHERE pageview_url IS NOT NULL
GROUP BY pageview_url
ORDER BY hits DESC, pageview_url
LIMIT 20
