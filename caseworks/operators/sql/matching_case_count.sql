SELECT count(*)::BIGINT AS total FROM (SELECT DISTINCT * FROM cases) c
