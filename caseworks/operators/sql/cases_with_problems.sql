WITH c AS (SELECT DISTINCT * FROM cases),
dup AS (SELECT case_number FROM c WHERE case_number IS NOT NULL GROUP BY case_number HAVING count(*) > 1)
SELECT c.*,
       list_filter([
         CASE WHEN c.case_number IN (SELECT case_number FROM dup) THEN 'duplicate_case_number' END,
         CASE WHEN c.case_type NOT IN ('Benefits Claim', 'FOIA Request', 'Permit Application', 'Appeal') THEN 'bad_case_type' END,
         CASE WHEN c.status NOT IN ('New', 'In Review', 'Pending Info', 'Approved', 'Denied', 'Closed') THEN 'bad_status' END,
         CASE WHEN c.priority NOT IN ('Low', 'Medium', 'High', 'Urgent') THEN 'bad_priority' END,
         CASE WHEN c.case_number IS NULL OR c.citizen_name IS NULL OR c.case_type IS NULL OR c.status IS NULL
                   OR c.priority IS NULL OR c.created_at IS NULL OR c.updated_at IS NULL THEN 'null_field' END],
         lambda x: x IS NOT NULL) AS problems
FROM c
