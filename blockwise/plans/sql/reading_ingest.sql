-- Each good reading once with its measurement day.
SELECT DISTINCT reading_id, site_id, region_id, ts, kind, intensity, ingested_at, source, CAST(ts AS DATE) AS day
FROM readings WHERE intensity BETWEEN 0 AND 32767
