WITH c AS (SELECT DISTINCT * FROM cases),
r AS (SELECT id, CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS rank,
             sla_due_date FROM c)
SELECT id, rank::INTEGER AS rank, sla_due_date,
       row_number() OVER (ORDER BY rank, sla_due_date ASC NULLS LAST, id)::BIGINT AS position
FROM r
