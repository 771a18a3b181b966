WITH v AS (
  SELECT website_session_id,
         arg_min_null(pageview_url, website_pageview_id) AS landing_page,
         (epoch_us(MAX(created_at)) - epoch_us(MIN(created_at))) // 1000000 AS secs
  FROM website_pageviews GROUP BY website_session_id
)
SELECT v.landing_page, s.device_type, COUNT(*) AS sessions,
       quantile_cont(v.secs, 0.5) AS median_seconds,
       CAST(CAST((2 * CAST(SUM(v.secs) AS HUGEINT) * 100 + COUNT(v.secs))
                 // NULLIF(2 * COUNT(v.secs), 0) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_seconds,
       MAX(v.secs) AS max_seconds
FROM v JOIN website_sessions s USING (website_session_id)
GROUP BY v.landing_page, s.device_type
