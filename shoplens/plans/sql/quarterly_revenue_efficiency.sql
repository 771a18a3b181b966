-- Visits and orders are listed apart; an order counts in the period and channel of its visit.
WITH events AS (
  SELECT created_at, website_session_id AS visit, NULL AS purchase, NULL AS price
  FROM website_sessions
  UNION ALL
  SELECT visits.created_at, NULL, purchases.order_id, purchases.price_usd
  FROM shop_orders AS purchases
  JOIN website_sessions AS visits USING (website_session_id)
),
counted AS (
  SELECT CAST(date_part('year', created_at) AS INTEGER) AS year,
         CAST(date_part('quarter', created_at) AS INTEGER) AS quarter,
         count(DISTINCT visit) AS total_sessions, count(DISTINCT purchase) AS total_orders,
         sum(price) AS revenue
  FROM events
  GROUP BY ALL
),
c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS cents FROM counted)
SELECT year, quarter, total_sessions, total_orders,
       CAST(revenue AS DECIMAL(22,2)) AS total_revenue_usd,
       CAST(CAST((2 * CAST(total_orders AS HUGEINT) * 10000 + (total_sessions)) // (2 * NULLIF(total_sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_rate_percentage,
       CAST(CAST((2 * cents + total_orders) // (2 * NULLIF(total_orders, 0)) AS DOUBLE) / 100
            AS DECIMAL(22,2)) AS revenue_per_order_usd,
       CAST(CAST((2 * cents + total_sessions) // (2 * total_sessions) AS DOUBLE) / 100
            AS DECIMAL(22,2)) AS revenue_per_session_usd
FROM c
