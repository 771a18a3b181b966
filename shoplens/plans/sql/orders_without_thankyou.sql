SELECT o.order_id, o.website_session_id, o.created_at,
       EXISTS (SELECT 1 FROM website_sessions ws
               WHERE ws.website_session_id = o.website_session_id) AS has_session
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM website_pageviews wp
                  WHERE wp.website_session_id = o.website_session_id
                    AND wp.pageview_url = '/thank-you')
