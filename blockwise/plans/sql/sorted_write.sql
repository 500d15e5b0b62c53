-- The stored blocks unchanged, every row.
SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, intensity_index FROM intensity_blocks
