-- Block statistics with each site's own block length, labelled by the bands of the block's year.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1),
blocks AS (
  SELECT e.site_id, s.block_hours,
         to_timestamp(1730419200 + floor((epoch(e.ts) - 1730419200) / (3600 * s.block_hours)) * 3600 * s.block_hours) AS from_date,
         max(intensity) AS intensity_max,
         CAST((2 * sum(intensity) + count(*)) // (2 * count(*)) AS INTEGER) AS intensity_average,
         min(intensity) AS intensity_min, count(*) AS n_readings
  FROM eff e JOIN sites s USING (site_id) GROUP BY ALL)
SELECT b.site_id, b.from_date, b.from_date + to_hours(b.block_hours) AS to_date, b.intensity_max, b.intensity_average,
       b.intensity_min, b.n_readings, bd.label AS band_label
FROM blocks b LEFT JOIN bands bd ON bd.year = year(b.from_date)
  AND (bd.lo IS NULL OR bd.lo <= b.intensity_average) AND (bd.hi IS NULL OR b.intensity_average < bd.hi)
