SELECT CAST(year(oi.created_at) AS INTEGER) AS year, CAST(month(oi.created_at) AS INTEGER) AS month,
       oi.product_id, p.product_name,
       COUNT(*) AS lines, COUNT(DISTINCT oi.order_id) AS orders,
       CAST(SUM(oi.price_usd) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(oi.price_usd - oi.cogs_usd) AS DECIMAL(23,2)) AS total_profit
FROM order_items oi JOIN products p ON p.product_id = oi.product_id
GROUP BY ALL
