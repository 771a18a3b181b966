WITH returned AS (
    SELECT order_id, SUM(refund_amount_usd) AS amount
    FROM (SELECT DISTINCT * FROM order_item_refunds)
    GROUP BY order_id
), buyers AS (
    SELECT user_id, MAX(created_at) AS last_order_at, COUNT(*) AS orders,
           SUM(price_usd) - COALESCE(SUM(amount), 0) AS net_revenue
    FROM shop_orders LEFT JOIN returned USING (order_id)
    GROUP BY user_id
)
SELECT *,
       1 + 5 * (RANK() OVER (ORDER BY last_order_at) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS frequency_score,
       1 + 5 * (RANK() OVER (ORDER BY net_revenue) - 1) // COUNT(*) OVER () AS value_score
FROM buyers
