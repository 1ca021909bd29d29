-- Daily and month-to-date cost against budget, with runs of overspending.
-- uses: search_daily_load
WITH days AS (
  SELECT campaign_id, stats_day, coalesce(max(cost), 0)::DECIMAL(19, 6) AS cost,
    (max(budget) * 0.000001)::DECIMAL(19, 6) AS budget
  FROM search_daily_load WHERE campaign_id IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, (cost > budget) IS TRUE AS is_over,
    stats_day - (row_number() OVER (PARTITION BY campaign_id, is_over ORDER BY stats_day))::INT
      AS run
  FROM days
)
SELECT campaign_id, stats_day, cost, budget, cost::DOUBLE / nullif(budget, 0) AS budget_used,
  (sum(cost) OVER month)::DECIMAL(29, 6) AS month_cost,
  coalesce(sum(budget) OVER month, 0)::DECIMAL(29, 6) AS month_budget,
  if(is_over, row_number() OVER (PARTITION BY campaign_id, is_over, run ORDER BY stats_day), 0)::INT
    AS days_over
FROM runs
WINDOW month AS (PARTITION BY campaign_id, date_trunc('month', stats_day) ORDER BY stats_day)
