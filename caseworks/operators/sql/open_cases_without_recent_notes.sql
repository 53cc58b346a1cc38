WITH c AS (SELECT DISTINCT * FROM cases), n AS (SELECT DISTINCT * FROM case_notes),
l AS (SELECT case_id, max(created_at) AS last_note_at FROM n
      WHERE created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY case_id)
SELECT c.id, c.assigned_officer, l.last_note_at,
       floor((epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(coalesce(l.last_note_at, c.created_at)))
             / 86400000000.0)::BIGINT AS idle_days
FROM c LEFT JOIN l ON l.case_id = c.id
WHERE c.status NOT IN ('Approved', 'Denied', 'Closed')
  AND (l.last_note_at IS NULL OR l.last_note_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 30 DAY)
