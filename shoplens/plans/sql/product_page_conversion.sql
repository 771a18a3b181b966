WITH seen AS (
  SELECT DISTINCT pageview_url, website_session_id
  FROM website_pageviews
  WHERE pageview_url IN ('/the-velvet-otter', '/the-cloud-lamb', '/the-cafe-koala-duo',
                         '/the-pocket-fox-mini')
),
per_page AS (
  SELECT s.pageview_url,
         COUNT(*) AS sessions,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM shop_orders o
                                        WHERE o.website_session_id = s.website_session_id))
           AS converted
  FROM seen s
  GROUP BY s.pageview_url
)
SELECT pageview_url, sessions, converted, CAST(CAST((2 * CAST(converted AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS conversion_pct
FROM per_page
