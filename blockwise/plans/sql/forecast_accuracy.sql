-- Latest forecast against latest actual per site and half hour, summarised per region and day.
WITH v AS (SELECT * FROM readings WHERE intensity BETWEEN 0 AND 32767),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS rn
                     FROM v WHERE kind = 'forecast') WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS rn
                     FROM v WHERE kind = 'actual') WHERE rn = 1),
p AS (SELECT f.region_id, f.ts, CAST(f.intensity AS BIGINT) - a.intensity AS e FROM f JOIN a USING (site_id, ts))
SELECT region_id, CAST(ts AS DATE) AS day, count(*) AS n_pairs, avg(abs(e)) AS mean_abs_error, avg(e) AS mean_error,
       max(abs(e)) AS max_abs_error
FROM p GROUP BY ALL
