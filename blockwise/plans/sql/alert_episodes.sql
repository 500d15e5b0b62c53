-- Runs of consecutive alerting days per site.
WITH d AS (SELECT site_id, from_date, max(to_date) AS to_date, max(intensity_max) AS peak,
                  bool_or(coalesce(intensity_max > 220, false) OR coalesce(intensity_index = 'high', false)) AS alert
           FROM intensity_blocks WHERE epoch(to_date) - epoch(from_date) = 86400 GROUP BY ALL),
h AS (SELECT *, epoch(from_date) - 86400 * row_number() OVER (PARTITION BY site_id ORDER BY from_date) AS grp FROM d WHERE alert)
SELECT site_id, min(from_date) AS episode_start, max(to_date) AS episode_end, CAST(count(*) AS INTEGER) AS n_days, max(peak) AS peak_max
FROM h GROUP BY site_id, grp
