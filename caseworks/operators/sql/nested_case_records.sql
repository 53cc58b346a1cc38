WITH c AS (SELECT DISTINCT * FROM cases), n AS (SELECT DISTINCT * FROM case_notes),
nn AS (SELECT case_id,
              list(struct_pack(id := id, author := author, body := body, created_at := created_at)
                   ORDER BY created_at, id) AS notes
       FROM n GROUP BY case_id),
p AS (SELECT id, unnest(generate_series(0, ((id % 4) + 4) % 4)) AS position FROM c),
d AS (SELECT id,
             list(struct_pack(
                    name := (['Application Form', 'Proof of Identity', 'Supporting Statement', 'Income Verification'])[
                              (((id + position) % 4) + 4) % 4 + 1] || '.pdf',
                    pages := (1 + (((id + position) % 8) + 8) % 8)::INTEGER,
                    status := 'Processed',
                    checksum := substr(sha256(CAST(id AS VARCHAR) || '-' || CAST(position AS VARCHAR)), 1, 16))
                  ORDER BY position) AS documents
      FROM p GROUP BY id)
SELECT c.*, CASE WHEN c.status IN ('Approved', 'Denied', 'Closed') THEN false
                 ELSE c.sla_due_date < TIMESTAMPTZ '2026-03-01 00:00:00+00' END AS sla_breached,
       coalesce(nn.notes, []) AS notes, d.documents
FROM c LEFT JOIN nn ON nn.case_id = c.id JOIN d ON d.id = c.id
