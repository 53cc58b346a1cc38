WITH c AS (SELECT DISTINCT * FROM cases),
e AS (SELECT CAST(created_at AS DATE) AS day, 1 AS created, 0 AS closed FROM c
      UNION ALL SELECT CAST(closed_at AS DATE), 0, 1 FROM c WHERE closed_at IS NOT NULL)
SELECT day, sum(created)::BIGINT AS created, sum(closed)::BIGINT AS closed FROM e GROUP BY day
