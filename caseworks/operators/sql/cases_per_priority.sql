WITH c AS (SELECT DISTINCT * FROM cases)
SELECT priority, count(*)::BIGINT AS n FROM c GROUP BY priority
