-- Stored blocks per region, month and stored label.
SELECT s.region_id, strftime(b.from_date, '%Y-%m') AS month, b.intensity_index AS label, count(*) AS n
FROM intensity_blocks b JOIN sites s USING (site_id) GROUP BY ALL
