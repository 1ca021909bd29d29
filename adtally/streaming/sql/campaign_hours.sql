-- Delivery and cost per UTC hour and campaign.
-- uses: logged_events
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, campaign_id,
  count(*) FILTER (event_type = 'impression') AS impressions,
  count(*) FILTER (event_type = 'click') AS clicks,
  count(*) FILTER (event_type = 'install') AS installs,
  coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros,
  count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_events
FROM logged_events
WHERE ad_id IS NOT NULL AND event_type IN ('impression', 'click', 'install')
GROUP BY ALL
