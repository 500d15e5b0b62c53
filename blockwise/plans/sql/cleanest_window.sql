-- Each region's four hours with the lowest mean per day, among those with a reading in every half hour.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1),
r AS (SELECT region_id, CAST(ts AS DATE) AS day, CAST(floor(epoch(ts) / 1800) AS BIGINT) AS slot, intensity FROM eff),
days AS (SELECT region_id, day, sum(intensity) / count(*) AS day_mean FROM r GROUP BY ALL),
spans AS (SELECT a.region_id, a.day, a.slot, sum(b.intensity) / count(*) AS window_mean
  FROM (SELECT DISTINCT region_id, day, slot FROM r) a JOIN r b ON a.region_id = b.region_id AND a.day = b.day AND b.slot BETWEEN a.slot AND a.slot + 7
  GROUP BY ALL HAVING count(DISTINCT b.slot) = 8),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region_id, day ORDER BY window_mean, slot) AS rn FROM spans) WHERE rn = 1)
SELECT region_id, day, to_timestamp(slot * 1800) AS window_start, to_timestamp((slot + 8) * 1800) AS window_end, window_mean, day_mean
FROM best JOIN days USING (region_id, day)
