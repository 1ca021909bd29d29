-- Row counts and main sums of the seven stored tables, per day.
-- uses: attribution_ads_load, retention_refresh, search_daily_load, search_conversions_load
-- uses: social_daily_load, story_daily_load, unified_ad_performance
SELECT table_name, stats_day, count(*) AS row_count,
  coalesce(sum(amount), 0)::DECIMAL(29, 6) AS total
FROM (
  SELECT 'attribution_ads_load', stats_day, installs::DECIMAL(29, 6) FROM attribution_ads_load
  UNION ALL SELECT 'retention_refresh', stats_day, installs FROM retention_refresh
  UNION ALL SELECT 'search_daily_load', stats_day, cost FROM search_daily_load
  UNION ALL SELECT 'search_conversions_load', stats_day, conversions FROM search_conversions_load
  UNION ALL SELECT 'social_daily_load', stats_day, spend FROM social_daily_load
  UNION ALL SELECT 'story_daily_load', day, spend FROM story_daily_load
  UNION ALL SELECT 'unified_ad_performance', stats_day, cost FROM unified_ad_performance
) amounts(table_name, stats_day, amount)
GROUP BY ALL
