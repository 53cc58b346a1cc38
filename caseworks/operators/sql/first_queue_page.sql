WITH c AS (SELECT DISTINCT * FROM cases),
r AS (SELECT c.*, row_number() OVER (
        ORDER BY CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END,
                 sla_due_date ASC NULLS LAST, id)::BIGINT AS position FROM c)
SELECT position, id, case_number, citizen_name, case_type, status, priority, assigned_officer, sla_due_date,
       created_at, updated_at, closed_at,
       CASE WHEN status IN ('Approved', 'Denied', 'Closed') THEN false
            ELSE sla_due_date < TIMESTAMPTZ '2026-03-01 00:00:00+00' END AS sla_breached
FROM r WHERE position BETWEEN 1 AND 25
