-- One additive row per network, day and campaign.
-- uses: search_daily_load, social_daily_load, story_daily_load, attribution_ads_load
WITH delivery AS (
  SELECT network, stats_day, campaign_id, coalesce(sum(cost), 0)::DECIMAL(29, 6) AS cost,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
  FROM (
    SELECT DISTINCT 'search' AS network, stats_day, campaign_id, cost, impressions, clicks
    FROM search_daily_load
    UNION ALL SELECT 'social', stats_day, campaign_id, spend, impressions, action_link_click
    FROM social_daily_load
    UNION ALL SELECT 'story', day, campaign_id, spend, paid_impressions, swipes_ups
    FROM story_daily_load
  )
  WHERE campaign_id IS NOT NULL
  GROUP BY ALL
)
SELECT delivery.*, coalesce(sum(installs), 0)::BIGINT AS af_install,
  coalesce(sum(retention_day_1), 0)::BIGINT AS af_day1,
  coalesce(sum(revenue), 0)::DECIMAL(29, 6) AS revenue
FROM delivery LEFT JOIN attribution_ads_load USING (stats_day, campaign_id)
GROUP BY ALL
