WITH c AS (SELECT DISTINCT * FROM cases)
SELECT case_type, count(*)::BIGINT AS n FROM c GROUP BY case_type
