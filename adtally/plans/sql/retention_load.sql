-- Accepted rows that no later download covers, not even an empty one.
-- uses: judged_retention
SELECT stats_day,
  nullif(COLUMNS('^(media_source|partner|campaign_name|country)$'), '') AS "\0",
  nullif(COLUMNS('^(installs|complete_reg_.*|retention_day_.*)$'), '')::BIGINT AS "\0",
  CASE platform WHEN 'android' THEN '0' WHEN 'ios' THEN '1' ELSE '2' END AS platform
FROM judged_retention r
WHERE verdict = 'ok' AND NOT EXISTS (
  FROM (SELECT DISTINCT platform, from_day, to_day, fetched_at FROM retention_reports) d
  WHERE d.platform = r.platform AND d.fetched_at > r.fetched_at
    AND r.stats_day BETWEEN d.from_day AND d.to_day
)
