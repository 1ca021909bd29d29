-- Installs in the provider's two reports, side by side.
-- uses: attribution_ads_load, retention_details
WITH ads AS (
  SELECT stats_day, platform, media_source, coalesce(sum(installs), 0)::BIGINT AS n
  FROM attribution_ads_load GROUP BY ALL
), cohorts AS (
  SELECT stats_day, platform::INT AS platform, media_source, coalesce(sum(installs), 0)::BIGINT AS n
  FROM retention_details GROUP BY ALL
)
SELECT coalesce(a.stats_day, c.stats_day) AS stats_day,
  coalesce(a.platform, c.platform) AS platform,
  coalesce(a.media_source, c.media_source) AS media_source,
  a.n AS ad_installs, c.n AS retention_installs,
  CASE WHEN c.n IS NULL THEN 'ads_only' WHEN a.n IS NULL THEN 'retention_only'
       WHEN abs(a.n - c.n) <= 0.05 * greatest(a.n, c.n) THEN 'close' ELSE 'apart' END AS status
FROM ads a
FULL JOIN cohorts c ON a.stats_day = c.stats_day AND a.platform = c.platform
  AND a.media_source IS NOT DISTINCT FROM c.media_source
