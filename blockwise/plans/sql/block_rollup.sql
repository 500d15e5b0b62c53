-- Blocks of 1, 4 and 24 hours per site, region and overall, anchored at 2024-11-01T00:00Z (epoch 1730419200).
WITH eff AS (
  SELECT site_id, region_id, ts, intensity FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1),
areas AS (
  SELECT 'site' AS level, site_id AS area_id, ts, intensity FROM eff
  UNION ALL SELECT 'region', region_id, ts, intensity FROM eff
  UNION ALL SELECT 'all', 0, ts, intensity FROM eff)
SELECT level, CAST(area_id AS BIGINT) AS area_id, CAST(h AS INTEGER) AS block_hours,
       to_timestamp(1730419200 + floor((epoch(ts) - 1730419200) / (3600 * h)) * 3600 * h) AS from_date,
       to_timestamp(1730419200 + floor((epoch(ts) - 1730419200) / (3600 * h)) * 3600 * h + 3600 * h) AS to_date,
       max(intensity) AS intensity_max,
       CAST((2 * sum(intensity) + count(*)) // (2 * count(*)) AS INTEGER) AS intensity_average,
       min(intensity) AS intensity_min,
       count(*) AS n_readings
FROM areas, (SELECT unnest([1, 4, 24]) AS h) GROUP BY ALL
