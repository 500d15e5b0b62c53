-- Newest measurement and arrival per site up to 2025-02-01, and whether the feed went quiet for 24 hours.
WITH seen AS (SELECT site_id, max(ts) AS last_ts, max(ingested_at) AS last_ingested_at, count(*) AS n_rows
              FROM readings WHERE ingested_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00' GROUP BY site_id),
j AS (SELECT s.site_id, s.region_id, seen.last_ts, seen.last_ingested_at, coalesce(seen.n_rows, 0) AS n_rows,
             (epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(seen.last_ingested_at)) / 3600000000.0 AS lag_hours
      FROM sites s LEFT JOIN seen USING (site_id))
SELECT site_id, region_id, last_ts, last_ingested_at, n_rows, lag_hours, coalesce(lag_hours > 24, true) AS quiet FROM j
