SELECT utm_campaign, COUNT(*) AS sessions,
       CAST(CAST((2 * CAST(COUNT(*) AS HUGEINT) * 10000 + (SELECT COUNT(*) FROM website_sessions)) // (2 * NULLIF((SELECT COUNT(*) FROM website_sessions), 0)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS share_pct
FROM website_sessions
GROUP BY utm_campaign
