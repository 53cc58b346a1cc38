WITH l AS (SELECT DISTINCT * FROM command_log),
c AS (SELECT seq, body, trim(regexp_extract(path, '^/api/cases/([^/]+)/status$', 1)) AS seg
      FROM l WHERE method = 'PATCH' AND regexp_full_match(path, '/api/cases/[^/]+/status')),
d AS (SELECT seq, seg,
             coalesce(body <> '' AND NOT json_valid(body), false) AS bad,
             CASE WHEN body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
      FROM c)
SELECT seq,
       CASE WHEN regexp_full_match(seg, '-?[0-9]+') THEN TRY_CAST(seg AS BIGINT) END AS case_id,
       json_extract_string(obj, '$.status') AS status,
       nullif(json_extract_string(obj, '$.officer'), '') AS officer,
       CASE WHEN bad THEN 'malformed_body'
            WHEN coalesce(json_extract_string(obj, '$.status') NOT IN
                          ('New', 'In Review', 'Pending Info', 'Approved', 'Denied', 'Closed'), true)
            THEN 'invalid_status' END AS reject_reason
FROM d
