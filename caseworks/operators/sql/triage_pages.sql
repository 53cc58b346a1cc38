WITH c AS (SELECT DISTINCT * FROM cases),
r AS (SELECT id, row_number() OVER (
        ORDER BY CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END,
                 sla_due_date ASC NULLS LAST, id)::BIGINT AS position FROM c)
SELECT id, position, ceil(position / 25.0)::BIGINT AS page,
       (position - (ceil(position / 25.0)::BIGINT - 1) * 25)::INTEGER AS page_row
FROM r
