-- Accepted rows that no later download with an accepted row covers.
-- uses: judged_attribution
SELECT stats_day,
  nullif(COLUMNS('^(media_source|(campaign|adset|ad)_(name|id)|channel)$'), '') AS "\0",
  nullif(COLUMNS('^(installs|retention_day_1|.*_uniq_user|.*_event_counter)$'), '')::BIGINT AS "\0",
  nullif(revenue, '')::DECIMAL(19, 6) AS revenue,
  CASE platform WHEN 'android' THEN 0 WHEN 'ios' THEN 1 ELSE 2 END AS platform
FROM judged_attribution r
WHERE verdict = 'ok' AND NOT EXISTS (
  FROM (SELECT DISTINCT platform, from_day, to_day, fetched_at
        FROM judged_attribution WHERE verdict = 'ok') d
  WHERE d.platform = r.platform AND d.fetched_at > r.fetched_at
    AND r.stats_day BETWEEN d.from_day AND d.to_day
)
