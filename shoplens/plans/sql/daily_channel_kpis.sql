WITH g AS (
  SELECT CAST(ws.created_at AS DATE) AS visit_date, ws.utm_source, ws.utm_campaign,
         COUNT(DISTINCT ws.website_session_id) AS sessions,
         COUNT(o.order_id) AS orders,
         COALESCE(SUM(o.price_usd), 0) AS revenue
  FROM website_sessions ws
  LEFT JOIN shop_orders o ON o.website_session_id = ws.website_session_id
  GROUP BY ALL
)
SELECT visit_date, utm_source, utm_campaign, sessions, orders,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(CAST((2 * CAST(orders AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_pct
FROM g
