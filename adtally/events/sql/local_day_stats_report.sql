-- Campaign figures per calendar day in the ad's time zone.
-- uses: logged_events
WITH zoned AS (
  SELECT * REPLACE (
    if(time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC'),
       time_zone, 'America/Los_Angeles') AS time_zone)
  FROM logged_events
  WHERE campaign_id IS NOT NULL AND event_type IN ('impression', 'click', 'install')
)
SELECT campaign_id, time_zone, local_day,
  timezone(time_zone, local_day::TIMESTAMP) AS day_start,
  timezone(time_zone, (local_day + 1)::TIMESTAMP) AS day_end,
  count(*) FILTER (event_type = 'impression') AS impressions,
  count(*) FILTER (event_type = 'click') AS swipes,
  count(*) FILTER (event_type = 'install') AS total_installs,
  coalesce(sum(cost_micros), 0)::BIGINT AS spend_micros
FROM (SELECT *, timezone(time_zone, ts)::DATE AS local_day FROM zoned)
GROUP BY ALL
