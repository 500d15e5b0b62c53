-- Each response once with its success flag and error text.
SELECT DISTINCT response_id, site_id, status, coalesce(status = 200, false) AS ok,
       CASE WHEN coalesce(status = 200, false) THEN NULL ELSE body END AS error_text
FROM responses
