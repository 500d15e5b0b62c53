-- Final attempt states per day interval.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, interval_start ORDER BY try_number DESC, run_id DESC) AS rn
              FROM load_runs) WHERE rn = 1)
SELECT CAST(interval_start AS DATE) AS interval_day, state, count(*) AS n_sites FROM f GROUP BY ALL
