-- Installs claimed by the networks against those attributed by the provider.
-- uses: three_network_spend, search_daily_load, social_daily_load, story_daily_load
WITH claims(network, stats_day, campaign_id, claim) AS (
  SELECT DISTINCT 'search', stats_day, campaign_id, coalesce(conversions, 0)::DECIMAL(28, 2)
  FROM search_daily_load
  UNION ALL SELECT 'social', stats_day, campaign_id, sum(action_mobile_app_install)::BIGINT
  FROM social_daily_load GROUP BY ALL
  UNION ALL SELECT 'story', day, campaign_id, coalesce(total_installs, 0) FROM story_daily_load
)
SELECT network, campaign_id, count(*) AS days, sum(claim)::DECIMAL(28, 2) AS claimed,
  sum(af_install)::BIGINT AS attributed, claimed::DOUBLE / nullif(attributed, 0) AS claim_ratio,
  count(*) FILTER (abs(claim - af_install) > 0.2 * greatest(claim, af_install)) AS days_off
FROM three_network_spend NATURAL JOIN claims
GROUP BY network, campaign_id
