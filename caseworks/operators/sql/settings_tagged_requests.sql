WITH r AS (SELECT DISTINCT seq, started_at, flow, http_status FROM requests),
s AS (SELECT max(enabled) FILTER (WHERE name = 'HIGH_CPU') AS hc_e, max(intensity) FILTER (WHERE name = 'HIGH_CPU') AS hc_i,
             max(enabled) FILTER (WHERE name = 'DB_FAILURE_RATE') AS db_e, max(intensity) FILTER (WHERE name = 'DB_FAILURE_RATE') AS db_i,
             max(enabled) FILTER (WHERE name = 'BACKEND_SLOWDOWN') AS bs_e, max(intensity) FILTER (WHERE name = 'BACKEND_SLOWDOWN') AS bs_i,
             max(enabled) FILTER (WHERE name = 'loadgen') AS lg_e, max(intensity) FILTER (WHERE name = 'loadgen') AS lg_i
      FROM settings)
SELECT r.seq, r.started_at, r.flow, r.http_status,
       s.hc_e AND s.hc_i > 0 AS high_cpu_on, s.hc_i AS high_cpu_intensity,
       s.db_e AND s.db_i > 0 AS db_failure_rate_on, s.db_i AS db_failure_rate_intensity,
       s.bs_e AND s.bs_i > 0 AS backend_slowdown_on, s.bs_i AS backend_slowdown_intensity,
       s.lg_e AS loadgen_running, s.lg_i AS loadgen_rps
FROM r, s
