SELECT DISTINCT * FROM (
  SELECT 'website_pageviews' AS table_name, website_pageview_id AS record_id, 'null_url' AS reason
  FROM website_pageviews WHERE pageview_url IS NULL
  UNION ALL
  SELECT 'website_pageviews', website_pageview_id, 'unknown_session'
  FROM website_pageviews wp
  WHERE NOT EXISTS (SELECT 1 FROM website_sessions ws
                    WHERE ws.website_session_id = wp.website_session_id)
  UNION ALL
  SELECT 'shop_orders', order_id, 'unknown_session'
  FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM website_sessions ws
                    WHERE ws.website_session_id = o.website_session_id)
  UNION ALL
  SELECT 'order_items', order_item_id, 'unknown_product'
  FROM order_items oi
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = oi.product_id)
  UNION ALL
  SELECT 'order_item_refunds', order_item_refund_id, 'unknown_line'
  FROM order_item_refunds r
  WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.order_item_id = r.order_item_id)
)
