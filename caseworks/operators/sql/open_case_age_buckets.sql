WITH c AS (SELECT DISTINCT * FROM cases),
o AS (SELECT priority,
             floor((epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(created_at)) / 86400000000.0) AS age
      FROM c WHERE status NOT IN ('Approved', 'Denied', 'Closed')),
b AS (SELECT priority, CASE WHEN age < 8 THEN '0-7' WHEN age < 31 THEN '8-30' WHEN age < 91 THEN '31-90' ELSE '91+' END AS age_bucket,
             CASE WHEN age < 8 THEN 0 WHEN age < 31 THEN 1 WHEN age < 91 THEN 2 ELSE 3 END AS bucket_order
      FROM o)
SELECT priority, age_bucket, bucket_order::INTEGER AS bucket_order, count(*)::BIGINT AS open_cases FROM b GROUP BY ALL
