-- Runs of absent half hours between consecutive effective readings of a site.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1),
p AS (SELECT site_id, ts, lag(ts) OVER (PARTITION BY site_id ORDER BY ts) AS prev FROM eff)
SELECT site_id, prev + INTERVAL 30 MINUTE AS gap_from, ts AS gap_to,
       CAST((epoch(ts) - epoch(prev)) / 1800 - 1 AS BIGINT) AS n_slots
FROM p WHERE epoch(ts) - epoch(prev) > 1800
