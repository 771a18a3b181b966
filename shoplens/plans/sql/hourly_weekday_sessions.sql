WITH bounds AS (
  SELECT MIN(CAST(created_at AS DATE)) AS first_day, MAX(CAST(created_at AS DATE)) AS last_day
  FROM website_sessions
),
calendar AS (
  SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d
  FROM bounds WHERE first_day IS NOT NULL
),
calendar_days AS (
  SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(COUNT(*) AS INTEGER) AS days
  FROM calendar GROUP BY 1
),
slots AS (
  SELECT weekday, days, CAST(unnest(range(24)) AS INTEGER) AS hour FROM calendar_days
),
counts AS (
  SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
         COUNT(*) AS sessions
  FROM website_sessions WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT s.weekday, s.hour, s.days, COALESCE(n.sessions, 0) AS sessions,
       CAST(CAST((2 * CAST(COALESCE(n.sessions, 0) AS HUGEINT) * 100 + s.days) // (2 * s.days)
                 AS DOUBLE) / 100 AS DECIMAL(10,2)) AS avg_sessions
FROM slots s LEFT JOIN counts n ON n.weekday = s.weekday AND n.hour = s.hour
