-- The account listing with ids stripped of dashes.
SELECT * REPLACE (
    replace(account_id, '-', '') AS account_id, replace(manager_id, '-', '') AS manager_id),
  replace(mcc, '-', '') AS configured_id
FROM account_listing
