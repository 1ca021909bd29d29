-- The first event of each campaign day at which the running cost reaches the budget.
-- uses: logged_events
SELECT campaign_id, stats_day, budget, event_id AS alert_event_id, ts AS alert_ts, day_cost_micros
FROM (
  SELECT campaign_id, stats_day, b.budget, event_id, ts,
    sum(cost_micros) OVER (PARTITION BY campaign_id, stats_day ORDER BY ts, event_id) AS spent,
    (sum(cost_micros) OVER (PARTITION BY campaign_id, stats_day))::BIGINT AS day_cost_micros
  FROM logged_events
  JOIN (SELECT campaign_id, max(budget) AS budget FROM ad_catalog GROUP BY ALL) b
    USING (campaign_id)
  WHERE cost_micros > 0 AND b.budget > 0
)
WHERE spent >= budget
QUALIFY spent = min(spent) OVER (PARTITION BY campaign_id, stats_day)
