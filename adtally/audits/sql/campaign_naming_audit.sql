-- Campaign names that break their network's convention.
-- uses: search_daily_load, social_daily_load, story_daily_load
SELECT network, campaign_id, campaign_name, problem, min(stats_day) AS first_day,
  max(stats_day) AS last_day, coalesce(sum(cost), 0)::DECIMAL(29, 6) AS cost
FROM (
  SELECT 'search' AS network, campaign_id, campaign_name, 'no_country' AS problem, stats_day, cost
  FROM search_daily_load WHERE NOT regexp_full_match(country, '[A-Z][A-Z]')
  UNION ALL
  SELECT 'social', campaign_id, campaign_name, 'no_platform', stats_day, spend
  FROM social_daily_load WHERE platform = 2
  UNION ALL
  SELECT 'story', campaign_id, name, if(your_code = '', 'no_code', 'too_few_tokens'), day, spend
  FROM story_daily_load WHERE your_code = '' OR coalesce(len(string_split(name, '_')), 0) < 5
)
GROUP BY ALL
