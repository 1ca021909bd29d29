-- Search rows and social ad sets with their installs, once per code of their account.
-- uses: search_spend_with_installs, social_spend_with_installs, attribution_ads_load
WITH adsets AS (
  SELECT * EXCLUDE (ad_name, ad_id, af_install, af_day1) REPLACE (
    sum(impressions)::BIGINT AS impressions, sum(views)::BIGINT AS views,
    sum(clicks)::BIGINT AS clicks, sum(nique_lin_click)::BIGINT AS nique_lin_click,
    sum(conversions) AS conversions, sum(cost) AS cost)
  FROM social_spend_with_installs GROUP BY ALL
), installs AS (
  SELECT stats_day, adset_id, sum(installs)::BIGINT AS af_install,
    sum(retention_day_1)::BIGINT AS af_day1
  FROM attribution_ads_load GROUP BY ALL
)
SELECT * REPLACE (conversions::DECIMAL(28, 2) AS conversions, cost::DECIMAL(29, 6) AS cost)
FROM (
  SELECT * EXCLUDE (ad_name, ad_id) FROM search_spend_with_installs
  UNION ALL BY NAME FROM adsets LEFT JOIN installs USING (stats_day, adset_id)
) LEFT JOIN (SELECT DISTINCT * FROM account_codes) USING (account_id)
