SELECT ws.website_session_id,
       COUNT(o.order_id) AS n_orders,
       CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue
FROM website_sessions ws
LEFT JOIN shop_orders o ON o.website_session_id = ws.website_session_id
GROUP BY ws.website_session_id
