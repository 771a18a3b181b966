WITH g AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(quarter(created_at) AS INTEGER) AS quarter,
         utm_source, COUNT(*) AS sessions
  FROM website_sessions GROUP BY ALL
),
t AS (SELECT *, SUM(sessions) OVER (PARTITION BY year, quarter) AS quarter_sessions FROM g)
SELECT year, quarter, utm_source, sessions, CAST(CAST((2 * CAST(sessions AS HUGEINT) * 10000 + (quarter_sessions)) // (2 * NULLIF(quarter_sessions, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS share_pct FROM t
