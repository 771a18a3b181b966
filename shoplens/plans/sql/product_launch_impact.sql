-- Every product beside every visit.
WITH bought AS (
    SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue
    FROM shop_orders GROUP BY website_session_id),
dated AS (
    SELECT product_id, product_name, orders, revenue,
           floor((epoch_us(v.created_at) - epoch_us(p.created_at)) / 604800000000.0)::INT AS week
    FROM products AS p, website_sessions AS v LEFT JOIN bought USING (website_session_id)),
weekly AS (
    SELECT product_id, product_name, week, count(*) AS sessions,
           coalesce(sum(orders), 0)::BIGINT AS orders, sum(revenue) AS revenue
    FROM dated GROUP BY ALL)
SELECT product_id, product_name, week, sessions, orders, revenue,
       ((20000 * orders + sessions) // (2 * sessions))::DECIMAL(20, 0) * 0.01,
       (((revenue * 200)::HUGEINT + sessions) // (2 * sessions))::DECIMAL(20, 0) * 0.01
FROM weekly
