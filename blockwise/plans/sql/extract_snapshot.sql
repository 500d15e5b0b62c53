-- Extract records as received, numbered from 0 in fetch order.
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
        FROM el)
SELECT row_number() OVER (ORDER BY fetched_at, response_id, pos) - 1 AS ordinal, site_id, "from", "to",
       CAST(max AS INTEGER) AS intensity_max, CAST(average AS INTEGER) AS intensity_average, CAST(min AS INTEGER) AS intensity_min,
       "index" AS intensity_index
FROM rec WHERE job = 'extract'
