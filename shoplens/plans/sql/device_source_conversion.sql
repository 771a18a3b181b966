WITH g AS (
  SELECT ws.device_type, ws.utm_source,
         COUNT(DISTINCT ws.website_session_id) AS total_sessions,
         COUNT(DISTINCT o.order_id) AS total_orders
  FROM website_sessions ws
  LEFT JOIN shop_orders o ON o.website_session_id = ws.website_session_id
  GROUP BY ALL
)
SELECT device_type, utm_source, total_sessions, total_orders,
       CAST(CAST((2 * CAST(total_orders AS HUGEINT) * 10000 + (total_sessions)) // (2 * NULLIF(total_sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_rate_percentage
FROM g
