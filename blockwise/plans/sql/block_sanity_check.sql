-- Distinct stored blocks with impossible statistics or spans, one row per broken rule.
WITH b AS (SELECT DISTINCT * FROM intensity_blocks),
s AS (SELECT *, epoch(to_date) - epoch(from_date) AS secs FROM b)
SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, 'order' AS reason FROM s
WHERE intensity_max IS NOT NULL AND intensity_average IS NOT NULL AND intensity_min IS NOT NULL
  AND NOT (intensity_min <= intensity_average AND intensity_average <= intensity_max)
UNION ALL
SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, 'span' FROM s WHERE to_date <= from_date
UNION ALL
SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, 'length' FROM s
WHERE to_date > from_date AND NOT (secs % 3600 = 0 AND secs BETWEEN 3600 AND 86400)
