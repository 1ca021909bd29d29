-- Social spend and attributed installs per day and ad set.
-- uses: social_daily_load, attribution_ads_load
FROM (
  SELECT stats_day, adset_id, count(DISTINCT ad_id) AS ads,
    coalesce(sum(spend), 0)::DECIMAL(29, 6) AS cost,
    coalesce(sum(impressions), 0)::BIGINT AS impressions
  FROM social_daily_load WHERE adset_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
  SELECT stats_day, adset_id, sum(installs)::BIGINT AS af_install,
    sum(retention_day_1)::BIGINT AS af_day1
  FROM attribution_ads_load GROUP BY ALL
) USING (stats_day, adset_id)
