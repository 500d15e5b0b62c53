-- Band label of every stored block from its average and the bands of its year.
SELECT b.site_id, b.from_date, b.to_date, b.intensity_average, bd.label AS band_label
FROM intensity_blocks b LEFT JOIN bands bd ON bd.year = year(b.from_date)
  AND (bd.lo IS NULL OR bd.lo <= b.intensity_average) AND (bd.hi IS NULL OR b.intensity_average < bd.hi)
