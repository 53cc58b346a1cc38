WITH c AS (SELECT DISTINCT * FROM cases)
SELECT id AS case_id, coalesce(assigned_officer, 'Case Officer') AS author,
       'Reminder about the missing income statement mailed.' AS body,
       created_at + INTERVAL 259200 SECOND AS created_at
FROM c WHERE status = 'Pending Info'
