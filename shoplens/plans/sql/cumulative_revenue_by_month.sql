WITH 
  m AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
           SUM(price_usd) AS revenue
    FROM order_items GROUP BY 1, 2
  )

SELECT year, month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(revenue) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(22,2)) AS year_to_date,
       CAST(SUM(revenue) OVER (ORDER BY year, month) AS DECIMAL(22,2)) AS running_total
FROM m
