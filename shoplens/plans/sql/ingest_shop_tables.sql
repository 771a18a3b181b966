SELECT table_name, rows_in, rows_out, rows_in - rows_out AS repeats FROM (
  SELECT 'website_sessions' AS table_name, (SELECT COUNT(*) FROM website_sessions) AS rows_in,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_sessions)) AS rows_out
  UNION ALL SELECT 'website_pageviews', (SELECT COUNT(*) FROM website_pageviews),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews))
  UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
  UNION ALL SELECT 'order_item_refunds', (SELECT COUNT(*) FROM order_item_refunds),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_item_refunds))
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
)
