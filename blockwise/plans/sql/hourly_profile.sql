-- Mean effective intensity per region and UTC hour of day.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1)
SELECT region_id, CAST(hour(ts) AS INTEGER) AS hour, avg(intensity) AS mean_intensity, count(*) AS n_readings FROM eff GROUP BY ALL
