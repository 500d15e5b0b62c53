-- Distinct stored blocks whose label differs from the band label.
WITH b AS (SELECT DISTINCT * FROM intensity_blocks),
l AS (SELECT b.*, bd.label AS band_label FROM b LEFT JOIN bands bd ON bd.year = year(b.from_date)
      AND (bd.lo IS NULL OR bd.lo <= b.intensity_average) AND (bd.hi IS NULL OR b.intensity_average < bd.hi))
SELECT site_id, from_date, to_date, intensity_average, intensity_index AS stored_label, band_label
FROM l WHERE intensity_index IS DISTINCT FROM band_label
