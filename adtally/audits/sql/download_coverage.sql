-- Downloads and surviving rows for every report, platform and day of the period.
-- uses: judged_attribution, judged_retention, attribution_ads_load, retention_load
WITH slices AS (
  SELECT *, DATE '2024-02-01' + unnest(range(60))::INT AS stats_day
  FROM (SELECT *, unnest(['android', 'ios']) AS platform
        FROM (SELECT unnest(['attribution_reports', 'retention_reports']) AS feed))
), judged AS (
  SELECT 'attribution_reports' AS feed, * FROM judged_attribution
  UNION ALL BY NAME SELECT 'retention_reports' AS feed, * FROM judged_retention
), loaded AS (
  SELECT feed, ['android', 'ios'][code + 1] AS platform, stats_day, count(*) AS stored
  FROM (SELECT 'attribution_reports' AS feed, platform AS code, stats_day FROM attribution_ads_load
        UNION ALL SELECT 'retention_reports', platform::INT, stats_day FROM retention_load)
  GROUP BY ALL
), fetched AS (
  SELECT s.*, count(fetched_at) AS downloads, min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
  FROM slices s
  LEFT JOIN (SELECT DISTINCT feed, platform, from_day, to_day, fetched_at FROM judged) d
    ON d.feed = s.feed AND d.platform = s.platform AND stats_day BETWEEN from_day AND to_day
  GROUP BY ALL
)
SELECT fetched.*, coalesce(stored, 0) AS stored_rows,
  CASE WHEN stored > 0 THEN 'ok' WHEN verdict = 'ok' THEN 'cleared'
       WHEN downloads > 0 THEN 'empty' ELSE 'missing' END AS status
FROM fetched
LEFT JOIN loaded USING (feed, platform, stats_day)
LEFT JOIN (SELECT DISTINCT feed, platform, stats_day, verdict FROM judged WHERE verdict = 'ok')
  USING (feed, platform, stats_day)
