-- Campaign totals of the latest records among those fetched while the campaign was delivering.
-- uses: kept_insights
SELECT stats_day, account_id, campaign_id, count(DISTINCT ad_id) AS ads,
  coalesce(sum(spend), 0)::DECIMAL(29, 6) AS spend,
  coalesce(sum(impressions), 0)::BIGINT AS impressions,
  sum(action_mobile_app_install)::BIGINT AS installs
FROM (
  FROM kept_insights
  WHERE delivery_info IN ('active', 'limited')
  QUALIFY seq = max(seq) OVER (
    PARTITION BY account_id, campaign_id, adset_id, ad_id, stats_day, country, platform)
)
GROUP BY ALL
