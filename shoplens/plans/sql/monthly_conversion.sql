-- Visits and orders are listed apart; an order counts in the period and channel of its visit.
WITH events AS (
  SELECT created_at, website_session_id AS visit, NULL AS purchase
  FROM website_sessions
  UNION ALL
  SELECT visits.created_at, NULL, purchases.order_id
  FROM shop_orders AS purchases
  JOIN website_sessions AS visits USING (website_session_id)
),
counted AS (
  SELECT CAST(date_part('year', created_at) AS INTEGER) AS year,
         CAST(date_part('month', created_at) AS INTEGER) AS month,
         count(DISTINCT visit) AS total_sessions, count(DISTINCT purchase) AS total_orders
  FROM events
  GROUP BY ALL
)
SELECT year, month, monthname(make_date(year, month, 1)) AS month_name,
       total_sessions, total_orders,
       CAST(CAST((2 * CAST(total_orders AS HUGEINT) * 10000 + (total_sessions)) // (2 * NULLIF(total_sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_rate
FROM counted
