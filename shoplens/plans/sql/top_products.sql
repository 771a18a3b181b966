WITH t AS (
  SELECT oi.product_id, p.product_name,
         CAST(SUM(oi.price_usd) AS DECIMAL(22,2)) AS total_revenue,
         CAST(SUM(oi.price_usd - oi.cogs_usd) AS DECIMAL(23,2)) AS total_profit
  FROM order_items oi JOIN products p ON p.product_id = oi.product_id
  GROUP BY oi.product_id, p.product_name
),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id) AS position FROM t)
SELECT CAST(position AS INTEGER) AS position, product_id, product_name, total_revenue, total_profit
FROM r WHERE position <= 3
