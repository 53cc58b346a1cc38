WITH c AS (SELECT DISTINCT * FROM cases),
e AS (SELECT id, priority, sla_due_date,
             created_at + to_microseconds(86400000000 * CASE priority WHEN 'Urgent' THEN 5 WHEN 'High' THEN 12
                                                                 WHEN 'Medium' THEN 21 ELSE 30 END) AS expected_due
      FROM c)
SELECT id, priority, sla_due_date, expected_due,
       trunc((epoch_us(sla_due_date) - epoch_us(expected_due)) / 1000000.0)::BIGINT AS diff_seconds
FROM e WHERE sla_due_date IS NULL OR sla_due_date <> expected_due
