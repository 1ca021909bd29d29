-- Weekly sums and unit costs for all sixteen subsets of four dimensions.
-- uses: coded_spend_rows
SELECT *, if(impressions = 0, 0, cost::DOUBLE * 1000 / impressions) AS ecpm,
  if(clicks = 0, 0, cost::DOUBLE / clicks) AS cost_per_click,
  if(conversions = 0, 0, cost::DOUBLE / conversions::DOUBLE) AS cost_per_conversion
FROM (
  SELECT date_trunc('week', stats_day)::DATE AS week, rolled_up,
    if(rolled_up & 8 > 0, 'all', media_source) AS media_source,
    if(rolled_up & 4 > 0, 'all', platform) AS platform,
    if(rolled_up & 2 > 0, 'all', country) AS country,
    if(rolled_up & 1 > 0, 'all', is_retargeting) AS is_retargeting,
    coalesce(sum(cost), 0)::DECIMAL(29, 6) AS cost,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(conversions), 0)::DECIMAL(28, 2) AS conversions
  FROM (SELECT *, unnest(range(16))::INT AS rolled_up FROM coded_spend_rows)
  GROUP BY 1, 2, 3, 4, 5, 6
)
