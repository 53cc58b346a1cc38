WITH c AS (SELECT DISTINCT * FROM cases)
SELECT assigned_officer, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status NOT IN ('Approved', 'Denied', 'Closed'))::BIGINT AS open,
       count(*) FILTER (WHERE status NOT IN ('Approved', 'Denied', 'Closed')
                        AND sla_due_date < TIMESTAMPTZ '2026-03-01 00:00:00+00')::BIGINT AS breached,
       count(closed_at)::BIGINT AS closed
FROM c GROUP BY assigned_officer
