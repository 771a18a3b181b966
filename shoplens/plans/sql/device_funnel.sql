WITH v AS (
  SELECT ws.website_session_id, ws.device_type,
         COALESCE(bool_or(wp.pageview_url = '/products'), false) AS p,
         COALESCE(bool_or(wp.pageview_url IN ('/the-velvet-otter', '/the-cloud-lamb',
                                              '/the-cafe-koala-duo', '/the-pocket-fox-mini')),
                  false) AS pp,
         COALESCE(bool_or(wp.pageview_url = '/cart'), false) AS c,
         COALESCE(bool_or(wp.pageview_url = '/shipping'), false) AS s,
         COALESCE(bool_or(wp.pageview_url IN ('/billing', '/billing-2')), false) AS b,
         COALESCE(bool_or(wp.pageview_url = '/thank-you'), false) AS t
  FROM website_sessions ws
  LEFT JOIN website_pageviews wp ON wp.website_session_id = ws.website_session_id
  GROUP BY ws.website_session_id, ws.device_type
)
SELECT device_type, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE p) AS saw_products,
       COUNT(*) FILTER (WHERE pp) AS saw_product_page,
       COUNT(*) FILTER (WHERE c) AS saw_cart,
       COUNT(*) FILTER (WHERE s) AS saw_shipping,
       COUNT(*) FILTER (WHERE b) AS saw_billing,
       COUNT(*) FILTER (WHERE t) AS saw_thankyou
FROM v GROUP BY device_type
