WITH r AS (SELECT DISTINCT * FROM requests),
p AS (SELECT *, regexp_extract(path, '^/api/cases/([^/?]+)', 1) AS seg FROM r)
SELECT seq, started_at, finished_at, flow, method, path, case_id, http_status,
       list_filter([
         CASE WHEN finished_at < started_at THEN 'finish_before_start' END,
         CASE WHEN http_status IS NOT NULL AND finished_at IS NULL THEN 'status_without_finish' END,
         CASE WHEN http_status IS NULL AND finished_at IS NOT NULL THEN 'finish_without_status' END,
         CASE WHEN flow NOT IN ('browseQueue', 'openCase', 'dashboard', 'search', 'createCase', 'changeStatus', 'addNote')
              THEN 'unknown_flow' END,
         CASE WHEN flow IN ('openCase', 'changeStatus', 'addNote')
              THEN CASE WHEN case_id IS NULL OR NOT regexp_full_match(seg, '-?[0-9]+')
                             OR case_id <> TRY_CAST(seg AS BIGINT) OR TRY_CAST(seg AS BIGINT) IS NULL
                        THEN 'case_id_mismatch' END
              WHEN case_id IS NOT NULL THEN 'case_id_mismatch' END],
         lambda x: x IS NOT NULL) AS problems
FROM p
