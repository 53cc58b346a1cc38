WITH c AS (SELECT DISTINCT * FROM cases)
SELECT c.*, CASE WHEN status IN ('Approved', 'Denied', 'Closed') THEN false
                 ELSE sla_due_date < TIMESTAMPTZ '2026-03-01 00:00:00+00' END AS sla_breached
FROM c WHERE id IN (SELECT case_id FROM requests WHERE flow = 'openCase' AND case_id IS NOT NULL)
