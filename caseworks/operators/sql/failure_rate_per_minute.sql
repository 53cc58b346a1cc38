WITH r AS (SELECT DISTINCT * FROM requests)
SELECT flow, date_trunc('minute', started_at) AS minute, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE NOT http_status BETWEEN 200 AND 299)::BIGINT AS failed,
       (count(*) FILTER (WHERE NOT http_status BETWEEN 200 AND 299))::DOUBLE / count(*) AS failure_rate
FROM r WHERE http_status IS NOT NULL GROUP BY ALL
