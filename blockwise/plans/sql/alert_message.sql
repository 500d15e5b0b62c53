-- Alert subject and body text of every stored block.
WITH a AS (SELECT *, coalesce(intensity_max > 220, false) OR coalesce(intensity_index = 'high', false) AS alert,
                  strftime(from_date, '%Y-%m-%dT%H:%MZ') AS d FROM intensity_blocks)
SELECT site_id, from_date, to_date, alert,
       CASE WHEN alert THEN 'ALERT! Carbon intensity above normal values! (' || d || ')'
            ELSE 'Carbon intensity between normal values (' || d || ')' END AS subject,
       'Maximum intensity: ' || coalesce(CAST(intensity_max AS VARCHAR), '') || chr(10) || 'Index: ' || coalesce(intensity_index, '') AS body
FROM a
