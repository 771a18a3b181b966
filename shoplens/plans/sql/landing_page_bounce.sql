-- One sorted pass finds where each visit began; visits and orders are then counted apart.
WITH entries AS (
    SELECT website_session_id, pageview_url AS landing_page,
           count(*) OVER (PARTITION BY website_session_id) AS hits
    FROM website_pageviews
    QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) = 1),
counts AS (
    SELECT landing_page, 1 AS visit, (hits = 1)::INT AS bounce, 0 AS purchase, NULL AS price
    FROM entries
    UNION ALL
    SELECT landing_page, 0, 0, 1, price_usd FROM shop_orders JOIN entries USING (website_session_id)),
pages AS (
    SELECT landing_page, sum(visit) AS visits, sum(purchase) AS purchases, sum(bounce) AS bounces
    FROM counts GROUP BY landing_page)
SELECT *, (20000 * bounces + visits) // (2 * visits) * 0.01::DECIMAL(3, 2) FROM pages
