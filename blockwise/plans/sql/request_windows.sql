-- 30-day request windows over 2024-11-01 to 2025-01-31.
WITH w AS (SELECT k AS window_no, DATE '2024-11-01' + CAST(k * 30 AS INTEGER) AS f,
                  least(DATE '2024-11-01' + CAST(k * 30 + 29 AS INTEGER), DATE '2025-01-31') AS l
           FROM range(0, 4) AS r(k))
SELECT site_id, CAST(window_no AS INTEGER) AS window_no, CAST(f AS TIMESTAMPTZ) AS window_from,
       CAST(l AS TIMESTAMPTZ) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE AS window_to
FROM sites, w
