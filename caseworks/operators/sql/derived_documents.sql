WITH c AS (SELECT DISTINCT id FROM cases),
p AS (SELECT id, unnest(generate_series(0, ((id % 4) + 4) % 4)) AS position FROM c)
SELECT id AS case_id, position::INTEGER AS position,
       (['Application Form', 'Proof of Identity', 'Supporting Statement', 'Income Verification'])[
         (((id + position) % 4) + 4) % 4 + 1] || '.pdf' AS name,
       (1 + (((id + position) % 8) + 8) % 8)::INTEGER AS pages,
       'Processed' AS status,
       substr(sha256(CAST(id AS VARCHAR) || '-' || CAST(position AS VARCHAR)), 1, 16) AS checksum
FROM p
