-- A visit counts once for each of its orders, and once without any.
WITH visits AS (
    SELECT date_trunc('month', created_at) AS start, utm_source, utm_campaign, http_referer, device_type,
           (SELECT count(*) FROM shop_orders AS o
            WHERE o.website_session_id = website_sessions.website_session_id) AS purchases
    FROM website_sessions),
groups AS (
    SELECT start, utm_source, utm_campaign, http_referer, device_type,
           sum(greatest(purchases, 1)) AS sessions, sum(purchases) AS purchases
    FROM visits GROUP BY ALL)
SELECT year(start), month(start), monthname(start), * EXCLUDE (start) FROM groups
