-- Campaign days with impressions, described by the campaign's smallest ad.
-- uses: logged_events
SELECT stats_day, campaign_id, c.campaign_name, c.campaign_state, c.account_name, c.budget,
  count(*) FILTER (event_type = 'impression') AS impressions,
  count(*) FILTER (event_type = 'click') AS clicks,
  coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
FROM logged_events
JOIN (FROM ad_catalog QUALIFY ad_id = min(ad_id) OVER (PARTITION BY campaign_id)) c
  USING (campaign_id)
WHERE event_type IN ('impression', 'click')
GROUP BY ALL
HAVING impressions > 0
