-- The accounts and cost below each manager.
-- uses: manager_links, search_daily_load
WITH RECURSIVE walk(ids) AS (
  SELECT DISTINCT [parent] FROM manager_links
  UNION ALL
  SELECT list_append(ids, child) FROM walk JOIN manager_links ON parent = ids[-1]
  WHERE NOT list_contains(ids, child)
), below AS (
  SELECT ids[1] AS manager_id, if(len(ids) > 1, ids[-1], NULL) AS account_id,
    min(len(ids) - 1) AS distance
  FROM walk GROUP BY ALL
), costs AS (
  SELECT account_id, sum(cost) AS cost
  FROM (SELECT replace(account_id, '-', '') AS account_id, max(cost) AS cost
        FROM search_daily_load GROUP BY 1, stats_day, campaign_id)
  GROUP BY ALL
)
SELECT manager_id, count(account_id) AS descendants,
  count(*) FILTER (cost > 0) AS spending_accounts, max(distance)::INT AS levels,
  coalesce(sum(cost), 0)::DECIMAL(29, 6) AS cost
FROM below LEFT JOIN costs USING (account_id)
GROUP BY ALL
