-- Site intervals whose final attempt failed or is still running.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, interval_start ORDER BY try_number DESC, run_id DESC) AS rn
              FROM load_runs) WHERE rn = 1)
SELECT site_id, interval_start, run_id, state, try_number, started_at FROM f WHERE state IN ('failed', 'running')
