WITH c AS (SELECT DISTINCT * FROM cases)
SELECT id AS case_id, coalesce(assigned_officer, 'Intake System') AS author,
       (['File number printed and mailed to the postal address on record.',
         'Household size copied from the tax extract.',
         'Interview slot offered for next week.',
         'Fee waiver form scanned into the folder.',
         'Letters will be written in the language ticked on the form.'])[
         (('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 5)::INTEGER + 1] AS body,
       created_at + INTERVAL 6 HOUR AS created_at
FROM c WHERE status <> 'New'
