-- Seven-day trailing mean of daily means over the days with data.
WITH eff AS (
  SELECT site_id, ts, region_id, kind, intensity, reading_id, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts
      ORDER BY (kind = 'actual') DESC, ingested_at DESC, reading_id DESC) AS rn
    FROM readings WHERE intensity BETWEEN 0 AND 32767) WHERE rn = 1),
d AS (SELECT site_id, CAST(ts AS DATE) AS day, avg(intensity) AS daily_average FROM eff GROUP BY ALL)
SELECT site_id, day, daily_average,
       avg(daily_average) OVER w AS rolling_average, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM d WINDOW w AS (PARTITION BY site_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
