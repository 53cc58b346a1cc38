WITH n AS (SELECT DISTINCT * FROM case_notes)
SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY created_at, id)::INTEGER AS seq_in_case,
       id, author, body, created_at
FROM n
