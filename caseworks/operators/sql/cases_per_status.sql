WITH c AS (SELECT DISTINCT * FROM cases)
SELECT status, count(*)::BIGINT AS n FROM c GROUP BY status
