-- The distinct links from a manager to a client.
-- uses: listing_entries
SELECT DISTINCT manager_id AS parent, account_id AS child
FROM listing_entries WHERE manager_id IS NOT NULL
