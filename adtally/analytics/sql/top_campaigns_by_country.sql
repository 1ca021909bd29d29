-- The five costliest campaigns per week and country.
-- uses: coded_spend_rows
SELECT week, country,
  (row_number() OVER (PARTITION BY week, country ORDER BY cost DESC, campaign_id))::INT AS position,
  campaign_id, cost, conversions,
  cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY week, country), 0) AS cost_share
FROM (
  SELECT date_trunc('week', stats_day)::DATE AS week, country, campaign_id,
    coalesce(sum(cost), 0)::DECIMAL(29, 6) AS cost,
    coalesce(sum(conversions), 0)::DECIMAL(28, 2) AS conversions
  FROM coded_spend_rows WHERE campaign_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 5
