-- Each listed account's name in its last row.
-- uses: listing_entries
SELECT account_id, name FROM listing_entries QUALIFY seq = max(seq) OVER (PARTITION BY account_id)
