-- Daily statistics per region over all effective readings of its sites.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1)
SELECT region_id, CAST(ts AS DATE) AS day, max(intensity) AS intensity_max,
       CAST((2 * sum(intensity) + count(*)) // (2 * count(*)) AS INTEGER) AS intensity_average,
       min(intensity) AS intensity_min, count(*) AS n_readings, count(DISTINCT site_id) AS n_sites
FROM eff GROUP BY ALL
