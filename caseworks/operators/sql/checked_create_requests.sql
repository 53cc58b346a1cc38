WITH l AS (SELECT DISTINCT * FROM command_log),
c AS (SELECT seq, body FROM l WHERE method = 'POST' AND regexp_full_match(path, '/api/cases/?')),
d AS (SELECT seq,
             coalesce(body <> '' AND NOT json_valid(body), false) AS bad,
             CASE WHEN body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
      FROM c),
f AS (SELECT seq, bad,
             json_extract_string(obj, '$.citizenName') AS name,
             json_extract_string(obj, '$.caseType') AS kind,
             json_extract_string(obj, '$.priority') AS pr
      FROM d)
SELECT seq, name AS citizen_name, kind AS case_type,
       CASE WHEN pr IN ('Low', 'Medium', 'High', 'Urgent') THEN pr ELSE 'Medium' END AS priority,
       CASE WHEN bad THEN 'malformed_body'
            WHEN name IS NULL OR name = '' OR kind IS NULL OR kind = '' THEN 'missing_name_or_type'
            WHEN kind NOT IN ('Benefits Claim', 'FOIA Request', 'Permit Application', 'Appeal') THEN 'unknown_case_type' END
         AS reject_reason
FROM f
