WITH v AS (
  SELECT ws.website_session_id, ws.created_at, ws.device_type,
         bool_or(wp.pageview_url = '/cart') AS saw_cart,
         bool_or(wp.pageview_url = '/thank-you') AS saw_ty
  FROM website_sessions ws
  JOIN website_pageviews wp ON wp.website_session_id = ws.website_session_id
  GROUP BY ALL
),
g AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
         device_type, COUNT(*) AS cart_sessions, COUNT(*) FILTER (WHERE saw_ty) AS completed
  FROM v WHERE saw_cart
  GROUP BY ALL
)
SELECT year, month, device_type, cart_sessions, completed,
       CAST(CAST((2 * CAST(cart_sessions - completed AS HUGEINT) * 10000 + (cart_sessions)) // (2 * NULLIF(cart_sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS abandonment_pct
FROM g
