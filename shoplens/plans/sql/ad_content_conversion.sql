-- Visits and orders are listed apart; an order counts in the period and channel of its visit.
WITH events AS (
  SELECT created_at, utm_source, utm_campaign, utm_content, website_session_id AS visit, NULL AS purchase, NULL AS price
  FROM website_sessions
  UNION ALL
  SELECT visits.created_at, visits.utm_source, visits.utm_campaign, visits.utm_content, NULL, purchases.order_id, purchases.price_usd
  FROM shop_orders AS purchases
  JOIN website_sessions AS visits USING (website_session_id)
),
counted AS (
  SELECT CAST(date_part('year', created_at) AS INTEGER) AS year,
         CAST(date_part('quarter', created_at) AS INTEGER) AS quarter, utm_source, utm_campaign, utm_content,
         count(DISTINCT visit) AS total_sessions, count(DISTINCT purchase) AS total_orders,
         sum(price) AS revenue
  FROM events
  GROUP BY ALL
)
SELECT year, quarter, utm_source, utm_campaign, utm_content, total_sessions, total_orders,
       CAST(revenue AS DECIMAL(22,2)) AS total_revenue_usd,
       CAST(CAST((2 * CAST(total_orders AS HUGEINT) * 10000 + total_sessions)
                 // (2 * total_sessions) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_pct
FROM counted
