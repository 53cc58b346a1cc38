WITH c AS (SELECT DISTINCT * FROM cases),
t AS (SELECT count(*)::BIGINT AS total FROM c),
p AS (SELECT total, greatest(1, ceil(total / 25.0))::BIGINT AS pages FROM t)
SELECT total, 1 AS page, 25 AS page_size,
       CASE WHEN total = 0 THEN 0 ELSE 1 END::BIGINT AS from_row,
       least(total, 25)::BIGINT AS to_row, pages,
       CASE WHEN pages > 1 THEN generate_series(1::BIGINT, least(pages, 5)::BIGINT) ELSE []::BIGINT[] END AS page_links
FROM p
