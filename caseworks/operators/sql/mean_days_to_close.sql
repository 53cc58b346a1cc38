WITH c AS (SELECT DISTINCT * FROM cases)
SELECT round(sum((epoch_us(closed_at) - epoch_us(created_at))::DECIMAL(38, 0))
             / (count(closed_at) * 86400000000.0), 1)::DOUBLE AS avg_days_to_close
FROM c WHERE closed_at IS NOT NULL
