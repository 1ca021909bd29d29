-- Every id with its direct managers and clients.
-- uses: manager_links, latest_account_names
SELECT i.account_id, n.name, n.account_id IS NOT NULL AS listed,
  array(SELECT parent FROM manager_links WHERE child = i.account_id ORDER BY 1) AS parents,
  array(SELECT child FROM manager_links WHERE parent = i.account_id ORDER BY 1) AS children
FROM (SELECT account_id FROM latest_account_names UNION SELECT parent FROM manager_links) i
LEFT JOIN latest_account_names n ON n.account_id = i.account_id
