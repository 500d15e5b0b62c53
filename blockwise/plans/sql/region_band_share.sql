-- Monthly share of each normalised label among a region's stored daily blocks.
WITH c AS (SELECT s.region_id, strftime(b.from_date, '%Y-%m') AS month, lower(trim(b.intensity_index)) AS label, count(*) AS n
           FROM intensity_blocks b JOIN sites s USING (site_id)
           WHERE epoch(b.to_date) - epoch(b.from_date) = 86400 GROUP BY ALL)
SELECT region_id, month, label, n, n / sum(n) OVER (PARTITION BY region_id, month) AS share FROM c
