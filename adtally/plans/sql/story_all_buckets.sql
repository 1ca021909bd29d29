-- Every daily bucket of the first series; the latest response wins.
-- uses: judged_responses
WITH series AS (
  SELECT *, json_extract(doc, '$.timeseries_stats[0].timeseries_stat.timeseries[*]') AS buckets
  FROM judged_responses
  WHERE verdict = 'ok' AND endpoint = 'stats' AND campaign_id IS NOT NULL
)
SELECT campaign_id, start_day + place::INT - 1 AS day, response_id,
  (bucket ->> '$.stats.impressions')::BIGINT AS paid_impressions,
  (bucket ->> '$.stats.swipes')::BIGINT AS swipes_ups,
  (bucket ->> '$.stats.total_installs')::BIGINT AS total_installs,
  ((bucket ->> '$.stats.spend')::BIGINT * 0.000001)::DECIMAL(19, 6) AS spend
FROM (SELECT *, unnest(buckets) AS bucket, generate_subscripts(buckets, 1) AS place FROM series)
QUALIFY response_id = max(response_id) OVER (PARTITION BY campaign_id, day)
