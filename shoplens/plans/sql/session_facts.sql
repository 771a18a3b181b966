WITH hits AS (SELECT DISTINCT website_session_id, website_pageview_id, pageview_url
              FROM website_pageviews),
per_visit AS (
  SELECT website_session_id, COUNT(*) AS n_hits,
         arg_min_null(pageview_url, website_pageview_id) AS landing_page,
         MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS reached_cart,
         MAX(CASE WHEN pageview_url = '/thank-you' THEN 1 ELSE 0 END) AS reached_thankyou
  FROM hits GROUP BY website_session_id
),
ords AS (
  SELECT website_session_id, COUNT(*) AS n_orders, SUM(price_usd) AS revenue
  FROM shop_orders GROUP BY website_session_id
)
SELECT ws.website_session_id, ws.created_at, ws.utm_source, ws.utm_campaign, ws.http_referer,
       ws.device_type, v.landing_page, COALESCE(v.n_hits, 0) AS pageviews,
       CAST(CASE WHEN v.n_hits = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_bounce,
       CAST(COALESCE(v.reached_cart, 0) AS INTEGER) AS reached_cart,
       CAST(COALESCE(v.reached_thankyou, 0) AS INTEGER) AS reached_thankyou,
       COALESCE(o.n_orders, 0) AS n_orders, CAST(o.revenue AS DECIMAL(22,2)) AS revenue
FROM website_sessions ws
LEFT JOIN per_visit v ON v.website_session_id = ws.website_session_id
LEFT JOIN ords o ON o.website_session_id = ws.website_session_id
