-- Conversion events per day, campaign and name.
-- uses: logged_events
SELECT *, EXISTS (
  FROM conversion_types t
  WHERE is_cal = 1 AND lower(t.conversion_name) = lower(n.conversion_name)) AS counted
FROM (
  SELECT stats_day, campaign_id, conversion_name, count(*) AS conversions
  FROM logged_events WHERE event_type = 'conversion' AND campaign_id IS NOT NULL GROUP BY ALL
) n
