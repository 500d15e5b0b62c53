-- The block table after upserting daily statistics and band labels computed from readings.
WITH eff AS (
  SELECT site_id, ts, intensity FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1),
b AS (SELECT site_id, to_timestamp(1730419200 + floor((epoch(ts) - 1730419200) / 86400) * 86400) AS from_date,
             max(intensity) AS mx, CAST((2 * sum(intensity) + count(*)) // (2 * count(*)) AS INTEGER) AS av, min(intensity) AS mn
      FROM eff GROUP BY ALL),
latest AS (SELECT b.site_id, b.from_date, b.from_date + INTERVAL 1 DAY AS to_date, CAST(mx AS SMALLINT) AS intensity_max,
                  CAST(av AS SMALLINT) AS intensity_average, CAST(mn AS SMALLINT) AS intensity_min, bd.label AS intensity_index
           FROM b LEFT JOIN bands bd ON bd.year = year(b.from_date)
             AND (bd.lo IS NULL OR bd.lo <= b.av) AND (bd.hi IS NULL OR b.av < bd.hi))
SELECT t.site_id, t.from_date, t.to_date,
       CASE WHEN l.site_id IS NOT NULL THEN l.intensity_max ELSE t.intensity_max END AS intensity_max,
       CASE WHEN l.site_id IS NOT NULL THEN l.intensity_average ELSE t.intensity_average END AS intensity_average,
       CASE WHEN l.site_id IS NOT NULL THEN l.intensity_min ELSE t.intensity_min END AS intensity_min,
       CASE WHEN l.site_id IS NOT NULL THEN l.intensity_index ELSE t.intensity_index END AS intensity_index
FROM intensity_blocks t LEFT JOIN latest l USING (site_id, from_date, to_date)
UNION ALL
SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, intensity_index FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM intensity_blocks t WHERE t.site_id = l.site_id AND t.from_date = l.from_date AND t.to_date = l.to_date)
