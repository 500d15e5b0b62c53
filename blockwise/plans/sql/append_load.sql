-- The block table plus every valid daily record, each response once.
WITH resp AS (SELECT DISTINCT * FROM responses),
ok AS (SELECT * FROM resp
       WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
el AS (SELECT response_id, site_id, job, run_start, fetched_at, p.pos,
              json_extract(body, '$.data[' || p.pos || ']') AS e
       FROM ok, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos) p),
rec AS (SELECT response_id, CAST(pos AS INTEGER) AS pos, site_id, job, run_start, fetched_at,
          CASE WHEN json_type(e, '$.from') = 'VARCHAR' THEN json_extract_string(e, '$.from') END AS "from",
          CASE WHEN json_type(e, '$.to') = 'VARCHAR' THEN json_extract_string(e, '$.to') END AS "to",
          CASE WHEN json_type(e, '$.intensity.max') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.intensity.max') AS BIGINT) END AS max,
          CASE WHEN json_type(e, '$.intensity.average') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.intensity.average') AS BIGINT) END AS average,
          CASE WHEN json_type(e, '$.intensity.min') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.intensity.min') AS BIGINT) END AS min,
          CASE WHEN json_type(e, '$.intensity.index') = 'VARCHAR' THEN json_extract_string(e, '$.intensity.index') END AS "index"
        FROM el),
chk AS (SELECT *, CASE WHEN regexp_full_match("from", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z') THEN try_strptime(substr("from", 1, 16) || ':00+00:00', '%Y-%m-%dT%H:%M:%S%z')
                 WHEN regexp_full_match("from", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime("from", '%Y-%m-%dT%H:%M:%S%z') END AS from_date, CASE WHEN regexp_full_match("to", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z') THEN try_strptime(substr("to", 1, 16) || ':00+00:00', '%Y-%m-%dT%H:%M:%S%z')
                 WHEN regexp_full_match("to", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime("to", '%Y-%m-%dT%H:%M:%S%z') END AS to_date FROM rec),
rsn AS (SELECT *, CASE WHEN from_date IS NULL OR to_date IS NULL OR from_date >= to_date THEN 'bad_time'
          WHEN NOT (coalesce(max BETWEEN -32768 AND 32767, true) AND coalesce(average BETWEEN -32768 AND 32767, true)
                    AND coalesce(min BETWEEN -32768 AND 32767, true)) THEN 'out_of_range'
          WHEN length("index") > 50 THEN 'too_long' END AS reason FROM chk),
valid AS (SELECT response_id, pos, site_id, job, run_start, fetched_at, from_date, to_date,
                 CAST(max AS SMALLINT) AS intensity_max, CAST(average AS SMALLINT) AS intensity_average,
                 CAST(min AS SMALLINT) AS intensity_min, "index" AS intensity_index FROM rsn WHERE reason IS NULL)
SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, intensity_index FROM intensity_blocks
UNION ALL
SELECT site_id, from_date, to_date, intensity_max, intensity_average, intensity_min, intensity_index FROM valid WHERE job = 'daily'
