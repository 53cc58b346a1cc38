WITH c AS (SELECT DISTINCT * FROM cases)
SELECT id, priority, sla_due_date,
       (epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(sla_due_date)) / 86400000000.0 AS days_overdue
FROM c
WHERE status NOT IN ('Approved', 'Denied', 'Closed') AND sla_due_date < TIMESTAMPTZ '2026-03-01 00:00:00+00'
