WITH r AS (SELECT DISTINCT * FROM order_item_refunds),
per_line AS (SELECT order_item_id, SUM(refund_amount_usd) AS amount FROM r GROUP BY order_item_id),
per_product AS (
  SELECT oi.product_id, p.product_name,
         COUNT(*) AS lines,
         COUNT(pl.order_item_id) AS refunded_lines,
         SUM(oi.price_usd - oi.cogs_usd) AS gross_profit,
         COALESCE(SUM(pl.amount), 0) AS refunded_amount
  FROM order_items oi
  JOIN products p ON p.product_id = oi.product_id
  LEFT JOIN per_line pl ON pl.order_item_id = oi.order_item_id
  GROUP BY oi.product_id, p.product_name
)
SELECT product_id, product_name, lines, refunded_lines,
       CAST(CAST((2 * CAST(refunded_lines AS HUGEINT) * 10000 + (lines)) // (2 * NULLIF(lines, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS refund_rate_pct,
       CAST(gross_profit AS DECIMAL(23,2)) AS gross_profit,
       CAST(refunded_amount AS DECIMAL(22,2)) AS refunded_amount,
       CAST(gross_profit - refunded_amount AS DECIMAL(24,2)) AS net_profit
FROM per_product
