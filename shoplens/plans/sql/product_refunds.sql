-- Lines and refunds are laid under each other and meet in the group of their line.
WITH line_events AS (
    SELECT order_item_id, product_id, NULL::DECIMAL(12, 2) AS refund FROM order_items
    UNION ALL
    SELECT order_item_id, NULL, refund_amount_usd FROM order_item_refunds),
lines AS (
    SELECT max(product_id) AS product_id, sum(refund) AS refunded
    FROM line_events GROUP BY order_item_id)
SELECT product_id, product_name, amount
FROM products, LATERAL (
    SELECT sum(refunded) AS amount FROM lines WHERE lines.product_id = products.product_id)
WHERE amount IS NOT NULL
