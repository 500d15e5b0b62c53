-- Repeated or partly NULL keys of the block table.
WITH r AS (SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, intensity_index, count(*) AS c
           FROM intensity_blocks GROUP BY ALL)
SELECT site_id, from_date, to_date, sum(c) AS n, count(*) AS distinct_rows FROM r GROUP BY ALL
HAVING sum(c) > 1 OR site_id IS NULL OR from_date IS NULL OR to_date IS NULL
