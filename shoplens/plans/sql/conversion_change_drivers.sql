WITH visits AS (
  SELECT year(created_at) AS y, quarter(created_at) AS q, utm_source, device_type,
         (SELECT COUNT(*) FROM shop_orders o WHERE o.website_session_id = s.website_session_id) AS n
  FROM website_sessions s
),
quarters AS (
  SELECT y, q, row_number() OVER (ORDER BY y, q) AS k, COUNT(*)::DOUBLE AS total, SUM(n) / COUNT(*)::DOUBLE AS rate
  FROM visits GROUP BY y, q
),
cells AS (
  SELECT k, utm_source, device_type, COUNT(*) AS sessions, SUM(n)::BIGINT AS orders
  FROM visits JOIN quarters USING (y, q) GROUP BY ALL
),
slots AS (
  SELECT k, utm_source, device_type FROM cells
  UNION
  SELECT k + 1, utm_source, device_type FROM cells
),
paired AS (
  SELECT b.y, b.q, s.utm_source, s.device_type, a.total AS t0, b.total AS t1, a.rate AS rate0, b.rate AS rate1,
         COALESCE(c1.sessions, 0) AS n1, COALESCE(c1.orders, 0) AS o1,
         COALESCE(c0.sessions, 0) AS n0, COALESCE(c0.orders, 0) AS o0
  FROM slots s
  JOIN quarters b ON b.k = s.k
  JOIN quarters a ON a.k = s.k - 1
  LEFT JOIN cells c1 ON c1.k = s.k AND c1.utm_source IS NOT DISTINCT FROM s.utm_source
                    AND c1.device_type IS NOT DISTINCT FROM s.device_type
  LEFT JOIN cells c0 ON c0.k = s.k - 1 AND c0.utm_source IS NOT DISTINCT FROM s.utm_source
                    AND c0.device_type IS NOT DISTINCT FROM s.device_type
),
rates AS (
  SELECT *, COALESCE(o1 / NULLIF(n1, 0)::DOUBLE, o0 / NULLIF(n0, 0)::DOUBLE) AS r1,
         COALESCE(o0 / NULLIF(n0, 0)::DOUBLE, o1 / NULLIF(n1, 0)::DOUBLE) AS r0
  FROM paired
)
SELECT y, q, utm_source, device_type, n1, o1, n0, o0,
       (n1 / t1 - n0 / t0) * (r0 + r1 - rate0 - rate1) / 2 AS mix_effect,
       (r1 - r0) * (n0 / t0 + n1 / t1) / 2 AS rate_effect
FROM rates
