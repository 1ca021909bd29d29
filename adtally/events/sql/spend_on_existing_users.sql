-- Delivery and cost by whether the person had installed or opened the app before.
-- uses: logged_events
SELECT stats_day, campaign_id, is_retargeting, audience,
  count(*) FILTER (event_type = 'impression') AS impressions,
  count(*) FILTER (event_type = 'click') AS clicks, count(DISTINCT user_id) AS users,
  (coalesce(sum(cost_micros), 0)::BIGINT * 0.000001)::DECIMAL(29, 6) AS cost,
  coalesce(
    sum(cost_micros) / nullif(sum(sum(cost_micros)) OVER (PARTITION BY stats_day, campaign_id), 0), 0
  ) AS cost_share
FROM (
  SELECT *,
    if(network = 'social' AND campaign_name ILIKE '%retargeting%', 'TRUE', 'FALSE') AS is_retargeting,
    CASE WHEN user_id IS NULL THEN 'unknown'
      WHEN EXISTS (
        FROM ad_events a
        WHERE a.user_id = e.user_id AND a.ts < e.ts AND a.event_type IN ('install', 'session')
      ) THEN 'existing' ELSE 'new' END AS audience
  FROM logged_events e
  WHERE event_type IN ('impression', 'click') AND campaign_id IS NOT NULL
)
GROUP BY stats_day, campaign_id, is_retargeting, audience
