WITH c AS (SELECT DISTINCT * FROM cases),
g AS (
  SELECT case_type, priority, count(*) AS total,
         count(*) FILTER (WHERE status NOT IN ('Approved', 'Denied', 'Closed')) AS open,
         count(*) FILTER (WHERE status NOT IN ('Approved', 'Denied', 'Closed')
                          AND sla_due_date < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS breached
  FROM c GROUP BY CUBE (case_type, priority)
  UNION ALL SELECT NULL, NULL, 0, 0, 0)
SELECT case_type, priority, sum(total)::BIGINT AS total, sum(open)::BIGINT AS open, sum(breached)::BIGINT AS breached
FROM g GROUP BY case_type, priority
