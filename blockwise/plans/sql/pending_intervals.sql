-- Daily intervals without a successful load.
WITH i AS (SELECT site_id, d AS interval_start, d + INTERVAL 1 DAY AS interval_end
           FROM sites, unnest(generate_series(TIMESTAMPTZ '2024-11-01 00:00:00+00', TIMESTAMPTZ '2025-01-31 00:00:00+00', INTERVAL 1 DAY)) AS g(d))
SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.site_id = i.site_id AND r.interval_start = i.interval_start AND r.state = 'success')
