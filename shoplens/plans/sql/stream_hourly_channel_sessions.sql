SELECT date_trunc('hour', created_at) AS window_start, utm_source, COUNT(*) AS sessions
FROM website_sessions GROUP BY ALL
