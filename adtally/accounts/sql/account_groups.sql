-- Connected groups: every id passes on to its neighbours the smaller ids that have reached it.
-- uses: listing_entries, manager_links
WITH RECURSIVE ties AS (
  SELECT parent AS a, child AS b FROM manager_links UNION SELECT child, parent FROM manager_links
), reached(account_id, origin) AS (
  SELECT id, id FROM (SELECT account_id AS id FROM listing_entries UNION SELECT a FROM ties)
  UNION
  SELECT b, origin FROM reached JOIN ties ON a = account_id WHERE origin < b
)
SELECT account_id, group_id, count(*) OVER members AS group_size,
  bool_or(account_id IN (SELECT configured_id FROM listing_entries)) OVER members AS connected
FROM (SELECT account_id, min(origin) AS group_id FROM reached GROUP BY ALL)
WINDOW members AS (PARTITION BY group_id)
