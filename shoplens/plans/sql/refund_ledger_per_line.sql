WITH r AS (SELECT DISTINCT * FROM order_item_refunds),
per_line AS (
  SELECT order_item_id, COUNT(*) AS refunds, SUM(refund_amount_usd) AS refunded_amount
  FROM r GROUP BY order_item_id
)
SELECT p.order_item_id, p.refunds, CAST(p.refunded_amount AS DECIMAL(22,2)) AS refunded_amount,
       oi.price_usd AS line_price,
       CASE WHEN oi.price_usd IS NULL THEN 'unknown_line'
            WHEN p.refunded_amount > oi.price_usd THEN 'over_refunded'
            WHEN p.refunded_amount = oi.price_usd THEN 'full'
            ELSE 'partial' END AS status
FROM per_line p LEFT JOIN order_items oi ON oi.order_item_id = p.order_item_id
