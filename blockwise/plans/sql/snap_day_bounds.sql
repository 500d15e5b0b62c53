-- Request range of each run.
SELECT run_id, site_id, date_trunc('day', interval_start) AS request_from,
       date_trunc('day', interval_end) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE AS request_to
FROM load_runs
