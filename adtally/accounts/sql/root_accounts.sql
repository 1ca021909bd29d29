-- Listed accounts that are nobody's client.
-- uses: listing_entries, manager_links, latest_account_names
SELECT account_id, name,
  (SELECT count(*) FROM manager_links WHERE parent = account_id) AS direct_clients,
  account_id IN (SELECT configured_id FROM listing_entries) AS configured
FROM latest_account_names
WHERE account_id NOT IN (SELECT child FROM manager_links)
