WITH c AS (SELECT DISTINCT * FROM cases WHERE closed_at IS NOT NULL)
SELECT priority, count(*)::BIGINT AS closed_cases,
       count(*) FILTER (WHERE sla_due_date IS NOT NULL AND closed_at <= sla_due_date)::BIGINT AS on_time,
       count(*) FILTER (WHERE sla_due_date IS NOT NULL AND closed_at > sla_due_date)::BIGINT AS late,
       (count(*) FILTER (WHERE sla_due_date IS NOT NULL AND closed_at <= sla_due_date))::DOUBLE
         / nullif(count(*) FILTER (WHERE sla_due_date IS NOT NULL), 0) AS on_time_rate
FROM c GROUP BY priority
