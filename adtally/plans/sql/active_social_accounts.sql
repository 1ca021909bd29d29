-- The accounts with a roster interval that touches the period.
SELECT DISTINCT account_id
FROM account_roster
WHERE account_id IS NOT NULL AND start_date <= '2024-03-31' AND end_date >= '2024-02-01'
