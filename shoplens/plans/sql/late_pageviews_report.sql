WITH hits AS (SELECT DISTINCT website_session_id, website_pageview_id, created_at
              FROM website_pageviews),
marked AS (
  SELECT created_at,
         created_at < MAX(created_at) OVER (
           PARTITION BY website_session_id ORDER BY website_pageview_id
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM hits
),
daily AS (
  SELECT CAST(created_at AS DATE) AS hit_date, COUNT(*) AS hits,
         COUNT(*) FILTER (WHERE late) AS late_hits
  FROM marked GROUP BY 1
)
SELECT hit_date, hits, late_hits, CAST(CAST((2 * CAST(late_hits AS HUGEINT) * 10000 + (hits)) // (2 * NULLIF(hits, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS late_pct FROM daily
