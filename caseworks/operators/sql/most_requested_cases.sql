WITH r AS (SELECT DISTINCT * FROM requests),
c AS (SELECT case_id, count(*)::BIGINT AS requests,
             count(*) FILTER (WHERE http_status IS NOT NULL AND NOT http_status BETWEEN 200 AND 299)::BIGINT AS failed
      FROM r WHERE case_id IS NOT NULL GROUP BY case_id),
k AS (SELECT *, rank() OVER (ORDER BY requests DESC)::INTEGER AS rank FROM c)
SELECT case_id, requests, failed, rank FROM k WHERE rank <= 20
