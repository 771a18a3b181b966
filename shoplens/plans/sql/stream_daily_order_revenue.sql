SELECT CAST(created_at AS DATE) AS order_date, COUNT(*) AS orders,
       CAST(SUM(price_usd) AS DECIMAL(22,2)) AS revenue,
       CAST(CAST((2 * CAST(SUM(price_usd) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100
            AS DECIMAL(22,2)) AS avg_order_value
FROM shop_orders GROUP BY 1
