-- Successful responses whose body is not JSON or has no data array.
SELECT DISTINCT response_id, site_id,
       CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json' ELSE 'no_envelope' END AS reason, body
FROM responses
WHERE status = 200 AND (body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                        OR coalesce(json_type(body, '$.data') <> 'ARRAY', true))
