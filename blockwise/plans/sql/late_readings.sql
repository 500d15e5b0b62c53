-- Actual readings arriving more than an hour after their half hour ended.
SELECT DISTINCT reading_id, site_id, ts, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(ts) - 1800000000) / 1000000) AS BIGINT) AS delay_seconds
FROM readings
WHERE kind = 'actual' AND floor((epoch_us(ingested_at) - epoch_us(ts) - 1800000000) / 1000000) > 3600
