-- 24-hour block statistics per site, anchored at 2024-11-01T00:00Z (epoch 1730419200).
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1)
SELECT site_id,
       to_timestamp(1730419200 + floor((epoch(ts) - 1730419200) / 86400) * 86400) AS from_date,
       to_timestamp(1730419200 + floor((epoch(ts) - 1730419200) / 86400) * 86400 + 86400) AS to_date,
       max(intensity) AS intensity_max,
       CAST((2 * sum(intensity) + count(*)) // (2 * count(*)) AS INTEGER) AS intensity_average,
       min(intensity) AS intensity_min,
       count(*) AS n_readings
FROM eff GROUP BY ALL
