-- Every id that a loaded row shows, with its level, name, parent and day.
-- uses: search_daily_load, social_daily_load, story_daily_load
FROM (
  SELECT 'search', 'account', account_id, account_name, NULL, stats_day FROM search_daily_load
  UNION ALL SELECT 'search', 'campaign', campaign_id, campaign_name, account_id, stats_day
  FROM search_daily_load
  UNION ALL SELECT 'social', 'account', account_id, account_name, NULL, stats_day
  FROM social_daily_load
  UNION ALL SELECT 'social', 'campaign', campaign_id, campaign_name, account_id, stats_day
  FROM social_daily_load
  UNION ALL SELECT 'social', 'adset', adset_id, adset_name, campaign_id, stats_day
  FROM social_daily_load
  UNION ALL SELECT 'social', 'ad', ad_id, ad_name, adset_id, stats_day FROM social_daily_load
  UNION ALL SELECT 'story', 'account', ad_account_id, NULL, NULL, day FROM story_daily_load
  UNION ALL SELECT 'story', 'campaign', campaign_id, name, ad_account_id, day FROM story_daily_load
) sightings(network, level, entity_id, name, parent_id, stats_day)
WHERE entity_id IS NOT NULL
