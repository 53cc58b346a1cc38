WITH c AS (SELECT DISTINCT * FROM cases)
SELECT id, created_at + to_microseconds(86400000000 * CASE priority WHEN 'Urgent' THEN 5 WHEN 'High' THEN 12
                                                               WHEN 'Medium' THEN 21 ELSE 30 END) AS computed_due
FROM c
