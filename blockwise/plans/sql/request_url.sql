-- Request URL of each daily run.
SELECT r.run_id, r.site_id,
       'https://api.intensity-stats.example/intensity/stats/' || strftime(date_trunc('day', r.interval_start), '%Y-%m-%dT%H:%MZ') || '/'
       || strftime(date_trunc('day', r.interval_end) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE, '%Y-%m-%dT%H:%MZ') || '/24?site=' || s.code AS url
FROM load_runs r JOIN sites s USING (site_id)
