WITH c AS (SELECT DISTINCT id FROM cases), n AS (SELECT DISTINCT * FROM case_notes)
SELECT c.id,
       coalesce(list(struct_pack(id := n.id, author := n.author, body := n.body, created_at := n.created_at)
                     ORDER BY n.created_at, n.id) FILTER (WHERE n.id IS NOT NULL), []) AS notes
FROM c LEFT JOIN n ON n.case_id = c.id
GROUP BY c.id
