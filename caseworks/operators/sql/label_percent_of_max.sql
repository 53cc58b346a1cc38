WITH c AS (SELECT DISTINCT * FROM cases),
domain(dimension, label) AS (VALUES
  ('status', 'New'), ('status', 'In Review'), ('status', 'Pending Info'), ('status', 'Approved'),
  ('status', 'Denied'), ('status', 'Closed'),
  ('case_type', 'Benefits Claim'), ('case_type', 'FOIA Request'), ('case_type', 'Permit Application'),
  ('case_type', 'Appeal'),
  ('priority', 'Low'), ('priority', 'Medium'), ('priority', 'High'), ('priority', 'Urgent')),
seen AS (
  SELECT 'status' AS dimension, status AS label, count(*) AS n FROM c GROUP BY status
  UNION ALL SELECT 'case_type', case_type, count(*) FROM c GROUP BY case_type
  UNION ALL SELECT 'priority', priority, count(*) FROM c GROUP BY priority),
z AS (SELECT dimension, label, sum(n)::BIGINT AS n
      FROM (SELECT * FROM seen UNION ALL SELECT dimension, label, 0 FROM domain) t
      GROUP BY dimension, label)
SELECT dimension, label, n,
       floor(n::DOUBLE / greatest(1, max(n) OVER (PARTITION BY dimension))::DOUBLE * 100.0 + 0.5)::INTEGER AS pct
FROM z
