-- Lookback ranges of 1, 30 and 180 days ending 2025-02-01.
SELECT site_id, days, TIMESTAMPTZ '2025-02-01 00:00:00+00' - to_days(days) AS range_start, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS range_end
FROM sites, (VALUES (1), (30), (180)) AS v(days)
