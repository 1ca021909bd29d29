-- Cost and retained users per campaign, with retention rows matched by any name that it has had.
-- uses: entity_sightings, three_network_spend, retention_details
WITH names AS (
  SELECT name AS campaign_name, list(DISTINCT [network, entity_id]) AS owners
  FROM entity_sightings WHERE level = 'campaign' GROUP BY ALL
), days AS (
  SELECT status, network, campaign_id, stats_day, sum(cost) AS spent, sum(installs) AS users,
    sum(retention_day_7) AS r7, sum(retention_day_14) AS r14, sum(retention_day_30) AS r30
  FROM (
    SELECT 'campaign' AS status, network, campaign_id, stats_day, cost FROM three_network_spend
    UNION ALL BY NAME
    SELECT CASE WHEN owners IS NULL THEN 'unmatched' WHEN len(owners) = 1 THEN 'campaign'
      ELSE 'ambiguous' END AS status,
      if(len(owners) = 1, owners[1][1], NULL) AS network,
      if(len(owners) = 1, owners[1][2], NULL) AS campaign_id, *
    FROM retention_details LEFT JOIN names USING (campaign_name)
  )
  GROUP BY ALL
)
SELECT status, network, campaign_id, coalesce(sum(spent), 0)::DECIMAL(29, 6) AS cost,
  coalesce(sum(users), 0)::BIGINT AS installs, coalesce(sum(r7), 0)::BIGINT AS retained_7,
  coalesce(sum(r14), 0)::BIGINT AS retained_14, coalesce(sum(r30), 0)::BIGINT AS retained_30,
  coalesce(sum(spent) FILTER (r7 IS NOT NULL) / nullif(sum(r7), 0), 0) AS cost_per_retained_7,
  coalesce(sum(spent) FILTER (r14 IS NOT NULL) / nullif(sum(r14), 0), 0) AS cost_per_retained_14,
  coalesce(sum(spent) FILTER (r30 IS NOT NULL) / nullif(sum(r30), 0), 0) AS cost_per_retained_30
FROM days
GROUP BY ALL
