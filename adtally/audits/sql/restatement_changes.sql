-- Campaign installs that differ between consecutive versions of a day.
-- uses: judged_attribution
WITH covered AS (
  SELECT DISTINCT platform, fetched_at,
    from_day + unnest(range(to_day - from_day + 1))::INT AS stats_day
  FROM judged_attribution WHERE verdict = 'ok'
), versions AS (
  SELECT *, lag(fetched_at) OVER (PARTITION BY platform, stats_day ORDER BY fetched_at) AS previous
  FROM covered QUALIFY previous IS NOT NULL
), compared AS (
  SELECT v.platform, v.stats_day, v.fetched_at, nullif(campaign_id, '') AS campaign_id,
    (sum(n) FILTER (r.fetched_at = previous))::BIGINT AS old_installs,
    (sum(n) FILTER (r.fetched_at = v.fetched_at))::BIGINT AS new_installs
  FROM versions v
  JOIN (SELECT *, coalesce(try_cast(installs AS BIGINT), 0) AS n
        FROM judged_attribution WHERE verdict = 'ok') r USING (platform, stats_day)
  GROUP BY 1, 2, 3, 4
)
SELECT platform, stats_day, fetched_at, campaign_id,
  CASE WHEN old_installs IS NULL THEN 'added' WHEN new_installs IS NULL THEN 'removed'
       ELSE 'changed' END AS change,
  old_installs, new_installs
FROM compared
WHERE old_installs IS DISTINCT FROM new_installs
