-- The latest kept record of each key.
-- uses: kept_insights
SELECT * EXCLUDE (seq, delivery_info)
FROM kept_insights
QUALIFY seq = max(seq) OVER (
  PARTITION BY account_id, campaign_id, adset_id, ad_id, stats_day, country, platform)
