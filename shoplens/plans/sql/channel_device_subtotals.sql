-- CUBE over the labels, repeated for months, years and the whole history.
WITH bought AS (
    SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue
    FROM shop_orders GROUP BY website_session_id),
visits AS (
    SELECT year(created_at) AS y, month(created_at) AS m, utm_source AS s, utm_campaign AS c,
           http_referer AS r, device_type AS d, coalesce(orders, 0) AS orders, revenue
    FROM website_sessions LEFT JOIN bought USING (website_session_id)),
periods AS (
    SELECT y, m, * EXCLUDE (y, m) FROM visits
    UNION ALL SELECT y, NULL, * EXCLUDE (y, m) FROM visits
    UNION ALL SELECT NULL, NULL, * EXCLUDE (y, m) FROM visits),
totals AS (
    SELECT y, m, s, c, r, d, grouping(s) AS gs, grouping(c) AS gc, grouping(r) AS gr,
           grouping(d) AS gd, count(*) AS visits, sum(orders)::BIGINT AS orders,
           sum(revenue) AS revenue
    FROM periods GROUP BY y, m, CUBE (s, c, r, d))
SELECT *, ((20000 * orders + visits) // (2 * visits))::DECIMAL(20, 0) * 0.01 FROM totals
