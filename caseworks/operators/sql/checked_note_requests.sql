WITH l AS (SELECT DISTINCT * FROM command_log),
c AS (SELECT seq, body, trim(regexp_extract(path, '^/api/cases/([^/]+)/notes$', 1)) AS seg
      FROM l WHERE method = 'POST' AND regexp_full_match(path, '/api/cases/[^/]+/notes')),
d AS (SELECT seq, seg,
             coalesce(body <> '' AND NOT json_valid(body), false) AS bad,
             CASE WHEN body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
      FROM c)
SELECT seq,
       CASE WHEN regexp_full_match(seg, '-?[0-9]+') THEN TRY_CAST(seg AS BIGINT) END AS case_id,
       coalesce(nullif(json_extract_string(obj, '$.author'), ''), 'Case Officer') AS author,
       json_extract_string(obj, '$.body') AS body,
       CASE WHEN bad THEN 'malformed_body'
            WHEN coalesce(json_extract_string(obj, '$.body'), '') = '' THEN 'empty_body' END AS reject_reason
FROM d
