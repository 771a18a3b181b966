-- Each listed product looks up its own lines.
SELECT product_id, product_name, lines, revenue, profit,
       ((revenue * 100)::HUGEINT * 20000 + lines) // (2 * lines) * 0.000001::DECIMAL(7, 6)
FROM products, LATERAL (
    SELECT count(*) AS lines, sum(price_usd) AS revenue, sum(price_usd - cogs_usd) AS profit
    FROM order_items WHERE order_items.product_id = products.product_id)
WHERE lines > 0
