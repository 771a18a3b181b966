WITH lines AS (
  SELECT order_id, COUNT(*) AS n_lines, SUM(price_usd) AS line_price
  FROM order_items GROUP BY order_id
),
checked AS (
  SELECT o.created_at,
         CASE WHEN l.order_id IS NULL THEN o.items_purchased = 0
              ELSE o.items_purchased = l.n_lines AND o.price_usd = l.line_price END AS ok
  FROM shop_orders o LEFT JOIN lines l ON l.order_id = o.order_id
),
monthly AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
         COUNT(*) AS orders, COUNT(*) FILTER (WHERE ok) AS matched
  FROM checked GROUP BY 1, 2
),
orphans AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
         COUNT(*) AS n
  FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
  GROUP BY 1, 2
)
SELECT m.year, m.month, m.orders, m.matched, m.orders - m.matched AS mismatched,
       COALESCE(x.n, 0) AS lines_without_order
FROM monthly m LEFT JOIN orphans x ON x.year = m.year AND x.month = m.month
