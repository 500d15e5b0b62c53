-- Each response once with its fetch day.
SELECT DISTINCT response_id, site_id, job, url, run_start, fetched_at, block_hours, status, body, CAST(fetched_at AS DATE) AS fetch_day
FROM responses
