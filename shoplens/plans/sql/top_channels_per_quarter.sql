-- Visits and orders are listed apart; an order counts in the period and channel of its visit.
WITH events AS (
    SELECT created_at, utm_source, utm_campaign, 1 AS visit, 0 AS purchase FROM website_sessions
    UNION ALL
    SELECT v.created_at, v.utm_source, v.utm_campaign, 0, 1
    FROM shop_orders JOIN website_sessions AS v USING (website_session_id)),
channels AS (
    SELECT date_trunc('quarter', created_at) AS start, utm_source, utm_campaign,
           sum(visit) AS visits, sum(purchase) AS purchases
    FROM events GROUP BY ALL),
placed AS (
    SELECT *, 1 + (SELECT count(*) FROM channels AS other
                   WHERE other.start = channels.start AND other.purchases > channels.purchases) AS place
    FROM channels)
SELECT year(start), quarter(start), utm_source, utm_campaign, visits, purchases, place
FROM placed WHERE place <= 3
