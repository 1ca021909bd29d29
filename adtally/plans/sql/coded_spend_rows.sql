-- Distinct spend rows, once per code of their account.
-- uses: network_spend_rows
FROM (SELECT DISTINCT * FROM network_spend_rows)
LEFT JOIN (SELECT DISTINCT * FROM account_codes) USING (account_id)
