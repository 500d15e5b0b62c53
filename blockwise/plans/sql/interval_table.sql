-- Completed daily intervals of every site from 2024-11-01 to 2025-02-01.
SELECT site_id, d AS interval_start, d + INTERVAL 1 DAY AS interval_end
FROM sites, unnest(generate_series(TIMESTAMPTZ '2024-11-01 00:00:00+00', TIMESTAMPTZ '2025-01-31 00:00:00+00', INTERVAL 1 DAY)) AS g(d)
