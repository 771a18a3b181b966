SELECT website_session_id, MIN(created_at) FILTER (pageview_url = '/cart') AS first_cart_at,
       MAX(created_at) AS last_hit_at
FROM website_pageviews
WHERE website_session_id NOT IN (SELECT website_session_id FROM shop_orders)
GROUP BY website_session_id
HAVING first_cart_at IS NOT NULL
