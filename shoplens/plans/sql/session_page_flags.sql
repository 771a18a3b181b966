WITH 
  flags AS (
    SELECT website_session_id,
           MAX(CASE WHEN pageview_url = '/home' THEN 1 ELSE 0 END) AS saw_home,
           MAX(CASE WHEN pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS saw_lander_1,
           MAX(CASE WHEN pageview_url = '/lander-2' THEN 1 ELSE 0 END) AS saw_lander_2,
           MAX(CASE WHEN pageview_url = '/lander-3' THEN 1 ELSE 0 END) AS saw_lander_3,
           MAX(CASE WHEN pageview_url = '/lander-4' THEN 1 ELSE 0 END) AS saw_lander_4,
           MAX(CASE WHEN pageview_url = '/lander-5' THEN 1 ELSE 0 END) AS saw_lander_5,
           MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS saw_products,
           MAX(CASE WHEN pageview_url = '/the-velvet-otter' THEN 1 ELSE 0 END) AS saw_product_1,
           MAX(CASE WHEN pageview_url = '/the-cloud-lamb' THEN 1 ELSE 0 END) AS saw_product_2,
           MAX(CASE WHEN pageview_url = '/the-cafe-koala-duo' THEN 1 ELSE 0 END) AS saw_product_3,
           MAX(CASE WHEN pageview_url = '/the-pocket-fox-mini' THEN 1 ELSE 0 END) AS saw_product_4,
           MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS saw_cart,
           MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS saw_shipping,
           MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS saw_billing,
           MAX(CASE WHEN pageview_url = '/thank-you' THEN 1 ELSE 0 END) AS saw_thankyou
    FROM website_pageviews
    GROUP BY website_session_id
  )

SELECT website_session_id,
       CAST(saw_home AS INTEGER) AS saw_home, CAST(saw_lander_1 AS INTEGER) AS saw_lander_1,
       CAST(saw_lander_2 AS INTEGER) AS saw_lander_2, CAST(saw_lander_3 AS INTEGER) AS saw_lander_3,
       CAST(saw_lander_4 AS INTEGER) AS saw_lander_4, CAST(saw_lander_5 AS INTEGER) AS saw_lander_5,
       CAST(saw_products AS INTEGER) AS saw_products,
       CAST(saw_product_1 AS INTEGER) AS saw_product_1, CAST(saw_product_2 AS INTEGER) AS saw_product_2,
       CAST(saw_product_3 AS INTEGER) AS saw_product_3, CAST(saw_product_4 AS INTEGER) AS saw_product_4,
       CAST(saw_cart AS INTEGER) AS saw_cart, CAST(saw_shipping AS INTEGER) AS saw_shipping,
       CAST(saw_billing AS INTEGER) AS saw_billing, CAST(saw_thankyou AS INTEGER) AS saw_thankyou
FROM flags
