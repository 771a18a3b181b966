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
         CAST(date_part('quarter', created_at) AS INTEGER) AS quarter,
         count(DISTINCT visit) AS total_sessions, count(DISTINCT purchase) AS total_orders
  FROM events
  GROUP BY ALL
),
rated AS (
  SELECT year, quarter, total_sessions, total_orders,
         (2 * CAST(total_orders AS HUGEINT) * 10000 + total_sessions) // (2 * total_sessions)
           AS rate_units
  FROM counted
),
lagged AS (
  SELECT *, LAG(rate_units, 1, 0) OVER (ORDER BY year, quarter) AS prev_units
  FROM rated
)
SELECT year, quarter, total_sessions, total_orders,
       CAST(CAST(rate_units AS DOUBLE) / 10000 AS DECIMAL(10,4)) AS conversion_rate,
       CAST(CAST(prev_units AS DOUBLE) / 10000 AS DECIMAL(10,4)) AS previous_cvr,
       CAST(CAST(rate_units - prev_units AS DOUBLE) / 10000 AS DECIMAL(11,4)) AS quarterly_inc,
       CASE WHEN prev_units = 0 THEN NULL
            ELSE CAST(CAST(sign(rate_units - prev_units)
                           * ((2 * abs(rate_units - prev_units) * 10000 + prev_units)
                              // (2 * prev_units)) AS DOUBLE) / 100 AS DECIMAL(12,2))
       END AS quarterly_inc_in_percentage
FROM lagged
