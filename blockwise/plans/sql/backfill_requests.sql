-- 180-day lookback from 2025-02-01 cut into six 30-day windows, one URL per site and window.
WITH w AS (SELECT k AS window_no, DATE '2024-08-05' + CAST(k * 30 AS INTEGER) AS f,
                  least(DATE '2024-08-05' + CAST(k * 30 + 29 AS INTEGER), DATE '2025-01-31') AS l
           FROM range(0, 6) AS r(k))
SELECT site_id, CAST(window_no AS INTEGER) AS window_no, CAST(f AS TIMESTAMPTZ) AS window_from,
       CAST(l AS TIMESTAMPTZ) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE AS window_to,
       'https://api.intensity-stats.example/intensity/stats/' || strftime(CAST(f AS TIMESTAMP), '%Y-%m-%dT%H:%MZ') || '/'
       || strftime(CAST(l AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE, '%Y-%m-%dT%H:%MZ') || '/24?site=' || code AS url
FROM sites, w
