WITH counts AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year,
         CAST(month(created_at) AS INTEGER) AS month,
         utm_source, utm_campaign, http_referer,
         COUNT(*) AS session_count
  FROM website_sessions
  GROUP BY ALL
),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY year, month ORDER BY session_count DESC) AS rk
  FROM counts
)
SELECT utm_source, utm_campaign, http_referer, COUNT(*) AS months_in_top
FROM ranked
WHERE rk BETWEEN 1 AND 3
GROUP BY ALL
