-- Alerting and total daily blocks per region and month.
SELECT s.region_id, strftime(b.from_date, '%Y-%m') AS month, count(*) AS n_blocks,
       count(*) FILTER (WHERE coalesce(b.intensity_max > 220, false) OR coalesce(b.intensity_index = 'high', false)) AS n_alerts
FROM intensity_blocks b JOIN sites s USING (site_id)
WHERE epoch(b.to_date) - epoch(b.from_date) = 86400 GROUP BY ALL
