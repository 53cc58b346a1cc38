WITH r AS (SELECT DISTINCT * FROM requests),
f AS (SELECT flow, count(*) AS total,
             count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS ok,
             count(*) FILTER (WHERE http_status IS NOT NULL AND NOT http_status BETWEEN 200 AND 299) AS failed,
             count(*) FILTER (WHERE http_status IS NULL) AS in_flight
      FROM r GROUP BY flow)
SELECT flow, total::BIGINT AS total, ok::BIGINT AS ok, failed::BIGINT AS failed, in_flight::BIGINT AS in_flight FROM f
UNION ALL
SELECT NULL, coalesce(sum(total), 0)::BIGINT, coalesce(sum(ok), 0)::BIGINT, coalesce(sum(failed), 0)::BIGINT,
       coalesce(sum(in_flight), 0)::BIGINT FROM f
