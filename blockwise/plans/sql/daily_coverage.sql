-- Effective half hours per site and UTC day, out of 48.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1)
SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS slots, count(*) / 48.0 AS coverage FROM eff GROUP BY ALL
