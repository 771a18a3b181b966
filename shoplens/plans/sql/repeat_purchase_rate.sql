WITH ranked AS (
  SELECT user_id, order_id, created_at,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS rn
  FROM shop_orders
),
firsts AS (SELECT user_id, order_id AS first_id, created_at AS first_at FROM ranked WHERE rn = 1),
buyers AS (
  SELECT f.user_id, f.first_at,
         EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = f.user_id AND o.order_id <> f.first_id
                 AND o.created_at <= f.first_at + INTERVAL 30 DAY) AS r30,
         EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = f.user_id AND o.order_id <> f.first_id
                 AND o.created_at <= f.first_at + INTERVAL 60 DAY) AS r60,
         EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = f.user_id AND o.order_id <> f.first_id
                 AND o.created_at <= f.first_at + INTERVAL 90 DAY) AS r90
  FROM firsts f
),
monthly AS (
  SELECT CAST(year(first_at) AS INTEGER) AS year, CAST(month(first_at) AS INTEGER) AS month,
         COUNT(*) AS buyers,
         COUNT(*) FILTER (WHERE r30) AS repeat_30d,
         COUNT(*) FILTER (WHERE r60) AS repeat_60d,
         COUNT(*) FILTER (WHERE r90) AS repeat_90d
  FROM buyers GROUP BY 1, 2
)
SELECT year, month, buyers, repeat_30d, repeat_60d, repeat_90d,
       CAST(CAST((2 * CAST(repeat_30d AS HUGEINT) * 10000 + buyers) // (2 * buyers) AS DOUBLE) / 100
            AS DECIMAL(10,2)) AS repeat_30d_pct,
       CAST(CAST((2 * CAST(repeat_60d AS HUGEINT) * 10000 + buyers) // (2 * buyers) AS DOUBLE) / 100
            AS DECIMAL(10,2)) AS repeat_60d_pct,
       CAST(CAST((2 * CAST(repeat_90d AS HUGEINT) * 10000 + buyers) // (2 * buyers) AS DOUBLE) / 100
            AS DECIMAL(10,2)) AS repeat_90d_pct
FROM monthly
