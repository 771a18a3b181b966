WITH firsts AS (
  SELECT user_id, date_trunc('month', MIN(created_at))::DATE AS cohort_month
  FROM website_sessions GROUP BY user_id
),
visits AS (
  SELECT f.cohort_month, s.user_id, s.website_session_id,
         CAST(date_diff('month', f.cohort_month, s.created_at::DATE) AS INTEGER) AS month_offset
  FROM website_sessions s JOIN firsts f USING (user_id)
),
bought AS (
  SELECT cohort_month, month_offset, COUNT(*) AS orders, SUM(price_usd) AS revenue
  FROM visits JOIN shop_orders USING (website_session_id) GROUP BY ALL
),
seen AS (
  SELECT cohort_month, month_offset, COUNT(DISTINCT user_id) AS visitors, COUNT(*) AS sessions
  FROM visits GROUP BY ALL
),
sizes AS (SELECT cohort_month, COUNT(*) AS n FROM firsts GROUP BY ALL)
SELECT cohort_month, month_offset, visitors, CAST(CAST((2 * CAST(visitors AS HUGEINT) * 10000 + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS retention_pct,
       sessions, COALESCE(orders, 0) AS orders, revenue
FROM seen JOIN sizes USING (cohort_month) LEFT JOIN bought USING (cohort_month, month_offset)
