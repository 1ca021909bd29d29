-- Days far from the median of the campaign's fourteen days before.
-- uses: social_daily_load
WITH days AS (
  SELECT campaign_id, stats_day, coalesce(sum(spend), 0)::DECIMAL(29, 6) AS cost
  FROM social_daily_load WHERE campaign_id IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT d.*, median(h.cost::DECIMAL(30, 7)) AS middle, count(*)::INT AS history_days
  FROM days d
  JOIN days h ON h.campaign_id = d.campaign_id AND d.stats_day - h.stats_day BETWEEN 1 AND 14
  GROUP BY ALL
)
SELECT campaign_id, stats_day, if(cost > middle, 'spike', 'drop') AS kind, cost,
  middle::DOUBLE AS baseline, history_days
FROM judged
WHERE history_days >= 5 AND middle > 0 AND (cost >= 2.5 * middle OR cost <= 0.4 * middle)
