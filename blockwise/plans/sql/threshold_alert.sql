-- Alert flag of every stored block.
SELECT site_id, from_date, to_date, intensity_max, intensity_index,
       coalesce(intensity_max > 220, false) OR coalesce(intensity_index = 'high', false) AS alert
FROM intensity_blocks
