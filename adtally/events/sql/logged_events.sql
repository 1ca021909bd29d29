-- Each event once, with its UTC day and its ad's catalog row.
SELECT e.*, timezone('UTC', ts)::DATE AS stats_day, c.* EXCLUDE (ad_id)
FROM (SELECT DISTINCT * FROM ad_events) e
LEFT JOIN ad_catalog c USING (ad_id)
