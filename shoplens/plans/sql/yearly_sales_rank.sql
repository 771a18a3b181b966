WITH y AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year,
         CAST(SUM(price_usd) AS DECIMAL(22,2)) AS total_revenue,
         CAST(SUM(price_usd - cogs_usd) AS DECIMAL(23,2)) AS total_profit
  FROM order_items GROUP BY 1
)
SELECT year, total_revenue, total_profit,
       CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY total_profit DESC NULLS LAST) AS INTEGER) AS profit_rank
FROM y
