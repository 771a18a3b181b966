WITH ranked AS (
  SELECT user_id, utm_source, utm_campaign, http_referer,
         ROW_NUMBER() OVER (PARTITION BY user_id
                            ORDER BY created_at NULLS LAST, website_session_id) AS rn
  FROM website_sessions WHERE user_id IS NOT NULL
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
bought AS (
  SELECT user_id, COUNT(*) AS n, SUM(price_usd) AS revenue
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
),
g AS (
  SELECT f.utm_source, f.utm_campaign, f.http_referer,
         COUNT(*) AS visitors, COUNT(b.n) AS buyers,
         COALESCE(SUM(b.n), 0) AS orders, COALESCE(SUM(b.revenue), 0) AS revenue_usd
  FROM firsts f LEFT JOIN bought b USING (user_id)
  GROUP BY f.utm_source, f.utm_campaign, f.http_referer
)
SELECT utm_source, utm_campaign, http_referer, visitors, buyers, orders,
       CAST(revenue_usd AS DECIMAL(22,2)) AS revenue_usd,
       CAST(CAST((2 * CAST(buyers AS HUGEINT) * 10000 + visitors)
                 // (2 * visitors) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS buyer_pct,
       CAST(CAST(sign(revenue_usd) * ((2 * abs(CAST(revenue_usd * 100 AS HUGEINT)) + visitors)
                 // (2 * visitors)) AS DOUBLE) / 100 AS DECIMAL(22,2)) AS revenue_per_visitor
FROM g
