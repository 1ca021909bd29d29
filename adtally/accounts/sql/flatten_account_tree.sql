-- Every path from a root that visits no account twice.
-- uses: root_accounts, manager_links, latest_account_names
WITH RECURSIVE walk(ids) AS (
  SELECT [account_id] FROM root_accounts
  UNION ALL
  SELECT list_append(ids, child) FROM walk JOIN manager_links ON parent = ids[-1]
  WHERE NOT list_contains(ids, child)
)
SELECT array_to_string(ids, '/') AS path, ids[1] AS root_id, account_id, name,
  (len(ids) - 1)::INT AS depth
FROM walk JOIN latest_account_names ON account_id = ids[-1]
