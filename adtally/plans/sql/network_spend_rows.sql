-- The rows of both networks in the fact's terms, repeats included.
-- uses: search_daily_load, social_daily_load
SELECT * REPLACE (
  if(platform = 0, 'Android', 'iOS') AS platform,
  if(upper(country) = 'UK', 'GB', country) AS country)
FROM (
  SELECT 'search' AS network, stats_day, account_name, account_id, campaign_name, campaign_id,
    '--' AS adset_name, '0' AS adset_id, '--' AS ad_name, '0' AS ad_id, platform, country,
    impressions, 0 AS views, clicks, 0 AS nique_lin_click, conversions, cost,
    'FALSE' AS is_retargeting
  FROM search_daily_load
  UNION ALL BY NAME
  SELECT 'social' AS network,
    * EXCLUDE (action_mobile_app_install)
      RENAME (action_video_view AS views, action_link_click AS clicks,
              uniq_action_link_click AS nique_lin_click, spend AS cost),
    action_mobile_app_install::DECIMAL(18, 2) AS conversions,
    if(contains(lower(campaign_name), 'retargeting'), 'TRUE', 'FALSE') AS is_retargeting
  FROM social_daily_load
)
