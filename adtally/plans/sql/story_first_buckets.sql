-- The first bucket of each campaign's latest good statistics for a start day.
-- uses: judged_responses
SELECT campaign_id, start_day AS day,
  (bucket ->> '$.stats.impressions')::BIGINT AS paid_impressions,
  (bucket ->> '$.stats.swipes')::BIGINT AS swipes_ups,
  (bucket ->> '$.stats.total_installs')::BIGINT AS total_installs,
  (bucket ->> '$.stats.spend')::BIGINT AS orig_spend
FROM (
  SELECT *, doc -> '$.timeseries_stats[0].timeseries_stat.timeseries[0]' AS bucket
  FROM judged_responses
  WHERE verdict = 'ok' AND endpoint = 'stats' AND campaign_id IS NOT NULL
  QUALIFY response_id = max(response_id) OVER (PARTITION BY start_day, campaign_id)
)
WHERE json_type(bucket) = 'OBJECT'
