-- Invalid readings, each reading_id once, with the reason.
SELECT DISTINCT reading_id, site_id, ts, kind, intensity,
       CASE WHEN intensity IS NULL THEN 'null' WHEN intensity < 0 THEN 'negative' ELSE 'too_large' END AS reason
FROM readings WHERE intensity IS NULL OR intensity < 0 OR intensity > 32767
