-- Visits and orders are listed apart; an order counts in the period and channel of its visit.
WITH events AS (
  SELECT created_at, utm_source, utm_campaign, website_session_id AS visit, NULL AS purchase
  FROM website_sessions
  UNION ALL
  SELECT visits.created_at, visits.utm_source, visits.utm_campaign, NULL, purchases.order_id
  FROM shop_orders AS purchases
  JOIN website_sessions AS visits USING (website_session_id)
),
counted AS (
  SELECT CAST(date_part('year', created_at) AS INTEGER) AS year,
         CAST(date_part('quarter', created_at) AS INTEGER) AS quarter, utm_source, utm_campaign,
         count(DISTINCT visit) AS total_sessions, count(DISTINCT purchase) AS total_orders
  FROM events
  GROUP BY ALL
)
SELECT year, quarter, utm_source, utm_campaign, total_orders FROM counted
