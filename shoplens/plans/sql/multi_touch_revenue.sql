-- Every order beside every earlier visit of its buyer.
WITH touches AS (
    SELECT o.order_id, o.price_usd, v.utm_source, v.utm_campaign, v.http_referer,
           1.0::DOUBLE / count(*) OVER (PARTITION BY o.order_id) AS share
    FROM shop_orders AS o JOIN website_sessions AS v
      ON v.user_id = o.user_id AND v.created_at <= o.created_at),
credit AS (
    SELECT utm_source, utm_campaign, http_referer, count(DISTINCT order_id) AS touched,
           sum(share) AS orders, sum(share * price_usd::DOUBLE) AS revenue
    FROM touches GROUP BY ALL),
channels AS (SELECT DISTINCT utm_source, utm_campaign, http_referer FROM website_sessions)
SELECT c.utm_source, c.utm_campaign, c.http_referer, coalesce(touched, 0), coalesce(orders, 0.0),
       coalesce(revenue, 0.0)
FROM channels AS c LEFT JOIN credit
  ON c.utm_source IS NOT DISTINCT FROM credit.utm_source
 AND c.utm_campaign IS NOT DISTINCT FROM credit.utm_campaign
 AND c.http_referer IS NOT DISTINCT FROM credit.http_referer
