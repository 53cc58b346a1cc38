WITH c AS (SELECT DISTINCT * FROM cases),
days AS (SELECT CAST(d AS DATE) AS day
         FROM (SELECT min(CAST(created_at AS DATE)) AS first FROM c) f,
              generate_series(f.first::TIMESTAMP, DATE '2026-02-28'::TIMESTAMP, INTERVAL 1 DAY) g(d)
         WHERE f.first <= DATE '2026-02-28')
SELECT d.day,
       count(c.id) FILTER (WHERE c.id IS NOT NULL)::BIGINT AS open_at_end,
       count(c.id) FILTER (WHERE c.sla_due_date < (d.day + 1)::TIMESTAMP AT TIME ZONE 'UTC')::BIGINT AS overdue_at_end
FROM days d LEFT JOIN c
  ON c.created_at < (d.day + 1)::TIMESTAMP AT TIME ZONE 'UTC'
 AND (c.closed_at IS NULL OR c.closed_at >= (d.day + 1)::TIMESTAMP AT TIME ZONE 'UTC')
GROUP BY d.day
