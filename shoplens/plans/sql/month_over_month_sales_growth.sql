WITH 
  m AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
           SUM(price_usd) AS revenue
    FROM order_items GROUP BY 1, 2
  )

SELECT cur.year, cur.month, CAST(cur.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(prev.revenue AS DECIMAL(22,2)) AS previous_revenue,
       CAST(CAST(sign(CAST((cur.revenue - prev.revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((cur.revenue - prev.revenue) * 100 AS HUGEINT)) * 10000 + (CAST(prev.revenue * 100 AS HUGEINT))) // (2 * NULLIF(CAST(prev.revenue * 100 AS HUGEINT), 0))) AS DOUBLE) / 100 AS DECIMAL(12,2))
         AS growth_pct
FROM m cur
LEFT JOIN m prev
  ON prev.year * 12 + prev.month = cur.year * 12 + cur.month - 1
