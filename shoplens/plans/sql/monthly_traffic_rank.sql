WITH counts AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year,
         CAST(month(created_at) AS INTEGER) AS month,
         utm_source, utm_campaign, http_referer,
         COUNT(*) AS session_count
  FROM website_sessions
  GROUP BY ALL
)
SELECT year, month, monthname(make_date(year, month, 1)) AS month_name,
       utm_source, utm_campaign, http_referer, session_count,
       CAST(RANK() OVER (PARTITION BY year, month ORDER BY session_count DESC) AS INTEGER)
         AS channel_rank
FROM counts
