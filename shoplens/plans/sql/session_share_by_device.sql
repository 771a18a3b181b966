WITH g AS (SELECT device_type, COUNT(*) AS sessions FROM website_sessions GROUP BY device_type),
t AS (SELECT COUNT(*) AS n FROM website_sessions)
SELECT device_type, sessions, CAST(CAST((2 * CAST(sessions AS HUGEINT) * 10000 + (t.n)) // (2 * NULLIF(t.n, 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS share_pct FROM g, t
