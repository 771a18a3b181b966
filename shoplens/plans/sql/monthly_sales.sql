SELECT CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month,
       COUNT(DISTINCT order_id) AS number_of_sales,
       CAST(SUM(price_usd) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(price_usd - cogs_usd) AS DECIMAL(23,2)) AS total_profit
FROM order_items
GROUP BY 1, 2
