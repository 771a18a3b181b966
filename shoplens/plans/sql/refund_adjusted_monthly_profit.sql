WITH r AS (SELECT DISTINCT * FROM order_item_refunds),
per_line AS (SELECT order_item_id, SUM(refund_amount_usd) AS amount FROM r GROUP BY order_item_id),
monthly AS (
  SELECT CAST(year(oi.created_at) AS INTEGER) AS year, CAST(month(oi.created_at) AS INTEGER) AS month,
         SUM(oi.price_usd) AS revenue,
         SUM(oi.price_usd - oi.cogs_usd) AS gross_profit,
         COALESCE(SUM(pl.amount), 0) AS refunds
  FROM order_items oi LEFT JOIN per_line pl ON pl.order_item_id = oi.order_item_id
  GROUP BY 1, 2
)
SELECT year, month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(gross_profit AS DECIMAL(23,2)) AS gross_profit,
       CAST(refunds AS DECIMAL(22,2)) AS refunds,
       CAST(gross_profit - refunds AS DECIMAL(24,2)) AS net_profit,
       CAST(CAST(sign(CAST(refunds * 100 AS HUGEINT)) * ((2 * abs(CAST(refunds * 100 AS HUGEINT)) * 10000 + (CAST(revenue * 100 AS HUGEINT))) // (2 * NULLIF(CAST(revenue * 100 AS HUGEINT), 0))) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS refund_pct
FROM monthly
