-- Installs of each fetch of a day against those of its last fetch, by the age of the fetch.
-- uses: judged_attribution, judged_retention
WITH lines AS (
  SELECT 'attribution_reports' AS feed, *, true AS counts FROM judged_attribution WHERE verdict = 'ok'
  UNION ALL BY NAME
  SELECT 'retention_reports' AS feed, *,
    verdict = 'ok' AND country IS DISTINCT FROM 'all' AND media_source IS DISTINCT FROM 'all' AS counts
  FROM judged_retention
), fetches AS (
  SELECT feed, platform, stats_day, fetched_at,
    coalesce(sum(try_cast(installs AS BIGINT)) FILTER (counts), 0) AS n
  FROM (
    SELECT DISTINCT feed, platform, fetched_at,
      unnest(generate_series(from_day, to_day, INTERVAL 1 DAY))::DATE AS stats_day
    FROM (SELECT DISTINCT feed, platform, fetched_at, from_day, to_day FROM lines)
  ) LEFT JOIN lines USING (feed, platform, fetched_at, stats_day)
  GROUP BY ALL
)
SELECT feed, (timezone('UTC', fetched_at)::DATE - stats_day)::INT AS age, count(*) AS fetches,
  count(*) FILTER (n <> settled) AS fetches_off, sum(n)::BIGINT AS installs,
  sum(abs(n - settled))::BIGINT AS installs_off
FROM (
  SELECT *,
    first(n) OVER (PARTITION BY feed, platform, stats_day ORDER BY fetched_at DESC) AS settled
  FROM fetches
)
GROUP BY ALL
