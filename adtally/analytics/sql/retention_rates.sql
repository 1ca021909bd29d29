-- Weekly retention rates over the cohorts old enough for each age.
-- uses: retention_details
SELECT date_trunc('week', stats_day)::DATE AS week, media_source, platform, country,
  coalesce(sum(installs), 0)::BIGINT AS installs,
  sum(retention_day_1 + 0 * installs) / nullif(sum(installs + 0 * retention_day_1), 0) AS rate_1,
  sum(retention_day_7 + 0 * installs) / nullif(sum(installs + 0 * retention_day_7), 0) AS rate_7,
  sum(retention_day_14 + 0 * installs) / nullif(sum(installs + 0 * retention_day_14), 0) AS rate_14,
  sum(retention_day_30 + 0 * installs) / nullif(sum(installs + 0 * retention_day_30), 0) AS rate_30
FROM retention_details
GROUP BY ALL
