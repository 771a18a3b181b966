WITH f AS (
  SELECT website_session_id,
         MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS s1,
         MAX(CASE WHEN pageview_url IN ('/the-velvet-otter', '/the-cloud-lamb',
                                        '/the-cafe-koala-duo', '/the-pocket-fox-mini')
                  THEN 1 ELSE 0 END) AS s2,
         MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS s3,
         MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS s4,
         MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS s5,
         MAX(CASE WHEN pageview_url = '/thank-you' THEN 1 ELSE 0 END) AS s6
  FROM website_pageviews GROUP BY website_session_id
),
stages AS (
  SELECT 1 AS stage_no, 'products' AS stage, COUNT(*) FILTER (WHERE s1 = 1) AS sessions FROM f
  UNION ALL SELECT 2, 'product_page', COUNT(*) FILTER (WHERE s1 = 1 AND s2 = 1) FROM f
  UNION ALL SELECT 3, 'cart', COUNT(*) FILTER (WHERE s1 = 1 AND s2 = 1 AND s3 = 1) FROM f
  UNION ALL SELECT 4, 'shipping', COUNT(*) FILTER (WHERE s1 = 1 AND s2 = 1 AND s3 = 1 AND s4 = 1) FROM f
  UNION ALL SELECT 5, 'billing',
    COUNT(*) FILTER (WHERE s1 = 1 AND s2 = 1 AND s3 = 1 AND s4 = 1 AND s5 = 1) FROM f
  UNION ALL SELECT 6, 'thankyou',
    COUNT(*) FILTER (WHERE s1 = 1 AND s2 = 1 AND s3 = 1 AND s4 = 1 AND s5 = 1 AND s6 = 1) FROM f
),
lagged AS (SELECT *, LAG(sessions) OVER (ORDER BY stage_no) AS prev FROM stages)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, sessions,
       CAST(CAST((2 * CAST(prev - sessions AS HUGEINT) * 10000 + prev) // (2 * NULLIF(prev, 0))
                 AS DOUBLE) / 100 AS DECIMAL(10,2)) AS pct_lost
FROM lagged
