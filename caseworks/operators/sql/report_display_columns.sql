WITH c AS (SELECT DISTINCT * FROM cases)
SELECT id,
       coalesce(strftime(created_at, '%b %-d, %Y'), '—') AS created_display,
       coalesce(strftime(sla_due_date, '%b %-d, %Y'), '—') AS due_display,
       coalesce(strftime(closed_at, '%b %-d, %Y'), '—') AS closed_display,
       regexp_replace(lower(status), '\s+', '-', 'g') AS status_slug,
       regexp_replace(lower(priority), '\s+', '-', 'g') AS priority_slug,
       coalesce(nullif(assigned_officer, ''), 'Unassigned') AS officer_display
FROM c
