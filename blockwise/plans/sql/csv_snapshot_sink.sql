-- Stored blocks in export form, numbered in full column order with NULLs first.
SELECT row_number() OVER (ORDER BY site_id, from_date, to_date, intensity_max NULLS FIRST, intensity_average NULLS FIRST,
                                   intensity_min NULLS FIRST, intensity_index NULLS FIRST) - 1 AS ordinal,
       site_id, strftime(from_date, '%Y-%m-%dT%H:%MZ') AS "from", strftime(to_date, '%Y-%m-%dT%H:%MZ') AS "to",
       CAST(intensity_max AS INTEGER) AS intensity_max, CAST(intensity_average AS INTEGER) AS intensity_average,
       CAST(intensity_min AS INTEGER) AS intensity_min, intensity_index
FROM intensity_blocks
