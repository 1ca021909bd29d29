-- Cost per install over the last seven days and the seven before.
-- uses: social_daily_load, attribution_ads_load
WITH entries AS (
  SELECT ad_id, stats_day, spend, 0 AS installs FROM social_daily_load
  UNION ALL SELECT ad_id, stats_day, 0, installs FROM attribution_ads_load
), aged AS (
  SELECT d.*, d.stats_day - e.stats_day < 7 AS recent, spend, installs
  FROM (SELECT DISTINCT ad_id, stats_day FROM social_daily_load) d
  JOIN entries e ON e.ad_id = d.ad_id AND d.stats_day - e.stats_day BETWEEN 0 AND 13
)
SELECT ad_id, stats_day,
  coalesce(sum(spend) FILTER (recent), 0)::DECIMAL(29, 6) AS cost_7d,
  coalesce(sum(installs) FILTER (recent), 0)::BIGINT AS installs_7d,
  if(installs_7d = 0, 0, cost_7d::DOUBLE / installs_7d) AS cpi_7d,
  coalesce(sum(installs) FILTER (NOT recent), 0)::BIGINT AS previous_installs_7d,
  coalesce((sum(spend) FILTER (NOT recent))::DOUBLE / nullif(previous_installs_7d, 0), 0)
    AS previous_cpi_7d
FROM aged
GROUP BY ad_id, stats_day
