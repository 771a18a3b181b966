SELECT o.order_id, o.created_at, website_session_id, v.utm_source, v.utm_campaign, v.http_referer,
       v.device_type, o.price_usd
FROM website_sessions AS v JOIN shop_orders AS o USING (website_session_id)
