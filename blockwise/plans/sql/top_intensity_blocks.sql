-- Ten highest-max distinct blocks per region.
WITH b AS (SELECT DISTINCT * FROM intensity_blocks WHERE intensity_max IS NOT NULL),
r AS (SELECT s.region_id, b.*, row_number() OVER (PARTITION BY s.region_id ORDER BY b.intensity_max DESC, b.from_date, b.site_id, b.to_date,
        b.intensity_average ASC NULLS FIRST, b.intensity_min ASC NULLS FIRST, b.intensity_index ASC NULLS FIRST) AS rank
      FROM b JOIN sites s USING (site_id))
SELECT region_id, CAST(rank AS INTEGER) AS rank, site_id, from_date, to_date, intensity_max FROM r WHERE rank <= 10
