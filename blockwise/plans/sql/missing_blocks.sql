-- Days without a daily block strictly between a site's first and last daily block.
WITH d AS (SELECT DISTINCT site_id, from_date FROM intensity_blocks WHERE epoch(to_date) - epoch(from_date) = 86400),
b AS (SELECT site_id, date_trunc('day', min(from_date)) AS lo, date_trunc('day', max(from_date)) AS hi FROM d GROUP BY site_id),
g AS (SELECT site_id, unnest(generate_series(lo + INTERVAL 1 DAY, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS missing_from FROM b WHERE hi - lo >= INTERVAL 2 DAY)
SELECT g.site_id, g.missing_from, g.missing_from + INTERVAL 1 DAY AS missing_to
FROM g WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.site_id = g.site_id AND d.from_date = g.missing_from)
