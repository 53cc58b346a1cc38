WITH ids AS (
  SELECT id, count(*) AS rows,
         bool_or(case_number IS NULL OR citizen_name IS NULL OR case_type IS NULL OR status IS NULL
                 OR priority IS NULL OR created_at IS NULL OR updated_at IS NULL) AS has_null,
         bool_or(status IS NOT NULL AND status NOT IN ('New', 'In Review', 'Pending Info', 'Approved', 'Denied', 'Closed')) AS bad_status,
         bool_or(case_type IS NOT NULL AND case_type NOT IN ('Benefits Claim', 'FOIA Request', 'Permit Application', 'Appeal')) AS bad_type,
         bool_or(priority IS NOT NULL AND priority NOT IN ('Low', 'Medium', 'High', 'Urgent')) AS bad_priority
  FROM cases GROUP BY id),
nums AS (SELECT case_number FROM (SELECT DISTINCT case_number, id FROM cases WHERE case_number IS NOT NULL)
         GROUP BY case_number HAVING count(*) > 1),
notes AS (SELECT id, count(*) AS rows, any_value(case_id) AS case_id,
                 bool_or(case_id IS NULL OR author IS NULL OR body IS NULL OR created_at IS NULL) AS has_null
          FROM case_notes GROUP BY id)
SELECT 'cases_repeated_id' AS rule, (SELECT count(*) FROM ids WHERE rows > 1)::BIGINT AS violations
UNION ALL SELECT 'cases_duplicate_case_number', (SELECT count(*) FROM nums)::BIGINT
UNION ALL SELECT 'cases_null', (SELECT count(*) FROM ids WHERE has_null)::BIGINT
UNION ALL SELECT 'cases_bad_status', (SELECT count(*) FROM ids WHERE bad_status)::BIGINT
UNION ALL SELECT 'cases_bad_type', (SELECT count(*) FROM ids WHERE bad_type)::BIGINT
UNION ALL SELECT 'cases_bad_priority', (SELECT count(*) FROM ids WHERE bad_priority)::BIGINT
UNION ALL SELECT 'notes_repeated_id', (SELECT count(*) FROM notes WHERE rows > 1)::BIGINT
UNION ALL SELECT 'notes_null', (SELECT count(*) FROM notes WHERE has_null)::BIGINT
UNION ALL SELECT 'notes_orphan', (SELECT count(*) FROM notes n WHERE NOT EXISTS (SELECT 1 FROM cases c WHERE c.id = n.case_id))::BIGINT
