WITH per_order AS (
  SELECT order_id, primary_product_id,
         CAST(year(created_at) AS INTEGER) AS year, CAST(quarter(created_at) AS INTEGER) AS quarter
  FROM shop_orders
),
primary_orders AS (
  SELECT year, quarter, primary_product_id, COUNT(*) AS primary_orders
  FROM per_order GROUP BY 1, 2, 3
),
pairs AS (
  SELECT o.year, o.quarter, o.primary_product_id, i.product_id AS cross_sell_product_id,
         COUNT(DISTINCT o.order_id) AS cross_sell_orders
  FROM order_items i JOIN per_order o ON o.order_id = i.order_id
  WHERE i.is_primary_item = 0
  GROUP BY 1, 2, 3, 4
)
SELECT p.year, p.quarter, p.primary_product_id, p.cross_sell_product_id,
       t.primary_orders, p.cross_sell_orders,
       CAST(CAST((2 * CAST(p.cross_sell_orders AS HUGEINT) * 10000 + t.primary_orders)
                 // (2 * t.primary_orders) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS attach_rate_pct
FROM pairs p JOIN primary_orders t USING (year, quarter, primary_product_id)
