-- The accounts under each configured manager, except those managers.
-- uses: listing_entries
SELECT mcc, account_id, name
FROM listing_entries
WHERE account_id NOT IN (SELECT configured_id FROM listing_entries)
QUALIFY seq = max(seq) OVER (PARTITION BY mcc, account_id)
