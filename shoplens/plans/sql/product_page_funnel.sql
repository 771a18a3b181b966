WITH seen AS (
  SELECT DISTINCT pageview_url, website_session_id FROM website_pageviews
  WHERE pageview_url IN ('/the-velvet-otter', '/the-cloud-lamb', '/the-cafe-koala-duo',
                         '/the-pocket-fox-mini')
),
cart AS (SELECT DISTINCT website_session_id FROM website_pageviews WHERE pageview_url = '/cart'),
ty AS (SELECT DISTINCT website_session_id FROM website_pageviews WHERE pageview_url = '/thank-you'),
per_page AS (
  SELECT s.pageview_url, COUNT(*) AS sessions,
         COUNT(c.website_session_id) AS to_cart,
         COUNT(t.website_session_id) AS to_thankyou
  FROM seen s
  LEFT JOIN cart c ON c.website_session_id = s.website_session_id
  LEFT JOIN ty t ON t.website_session_id = s.website_session_id
  GROUP BY s.pageview_url
)
SELECT pageview_url, sessions, to_cart, to_thankyou,
       CAST(CAST((2 * CAST(to_cart AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS cart_pct,
       CAST(CAST((2 * CAST(to_thankyou AS HUGEINT) * 10000 + (sessions)) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS thankyou_pct
FROM per_page
