-- Effective readings: actual over forecast, then latest arrival, then greatest reading_id.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1)
SELECT * FROM eff
