WITH q AS (
  SELECT CAST(year(ws.created_at) AS INTEGER) AS year, CAST(quarter(ws.created_at) AS INTEGER) AS quarter,
         COUNT(DISTINCT ws.website_session_id) AS total_sessions,
         COUNT(DISTINCT o.order_id) AS total_orders
  FROM website_sessions ws
  LEFT JOIN shop_orders o ON o.website_session_id = ws.website_session_id
  GROUP BY 1, 2
),
rated AS (
  SELECT *, (2 * CAST(total_orders AS HUGEINT) * 10000 + total_sessions) // (2 * total_sessions) AS u
  FROM q
)
SELECT cur.year, cur.quarter, cur.total_sessions, cur.total_orders,
       CAST(CAST(cur.u AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_pct,
       CAST(CAST(prev.u AS DOUBLE) / 100 AS DECIMAL(10,2)) AS prior_year_pct,
       CAST(CAST(cur.u - prev.u AS DOUBLE) / 100 AS DECIMAL(11,2)) AS change_points
FROM rated cur
LEFT JOIN rated prev ON prev.year = cur.year - 1 AND prev.quarter = cur.quarter
