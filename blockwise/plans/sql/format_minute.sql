-- Distinct block starts in minute form.
SELECT DISTINCT from_date, strftime(from_date, '%Y-%m-%dT%H:%MZ') AS text FROM intensity_blocks
