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
      FROM (SELECT * FROM seen UNION ALL SELECT dimension, label, 0 FROM domain) t GROUP BY dimension, label),
m AS (SELECT map_from_entries(list(struct_pack(k := label, v := n)) FILTER (WHERE dimension = 'status')) AS by_status,
             map_from_entries(list(struct_pack(k := label, v := n)) FILTER (WHERE dimension = 'case_type')) AS by_type,
             map_from_entries(list(struct_pack(k := label, v := n)) FILTER (WHERE dimension = 'priority')) AS by_priority
      FROM z),
t AS (SELECT count(*)::BIGINT AS total,
             count(*) FILTER (WHERE status NOT IN ('Approved', 'Denied', 'Closed'))::BIGINT AS open,
             count(*) FILTER (WHERE status NOT IN ('Approved', 'Denied', 'Closed')
                              AND sla_due_date < TIMESTAMPTZ '2026-03-01 00:00:00+00')::BIGINT AS sla_breaches,
             round(sum((epoch_us(closed_at) - epoch_us(created_at))::DECIMAL(38, 0))
                   / (count(closed_at) * 86400000000.0), 1)::DOUBLE AS avg_days_to_close
      FROM c)
SELECT t.*, m.by_status, m.by_type, m.by_priority FROM t, m
