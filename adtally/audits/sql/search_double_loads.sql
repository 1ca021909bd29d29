-- Campaign days with more than one loaded row.
-- uses: search_daily_load
SELECT stats_day, account_id, campaign_id, count(*) AS copies,
  list(DISTINCT mcc ORDER BY mcc) AS managers,
  coalesce(sum(cost), 0)::DECIMAL(29, 6) AS loaded_cost,
  coalesce(sum(cost) - max(cost), 0)::DECIMAL(29, 6) AS excess_cost,
  count(DISTINCT (impressions, clicks, cost)) = 1 AS consistent
FROM search_daily_load
WHERE campaign_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
