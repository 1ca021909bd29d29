-- Every day of the period for every account that is active in it.
SELECT *, EXISTS (
  FROM account_roster r
  WHERE r.account_id = s.account_id AND stats_day BETWEEN start_date AND end_date) AS in_use
FROM (
  SELECT DISTINCT account_id, DATE '2024-02-01' + unnest(range(60))::INT AS stats_day
  FROM account_roster
  WHERE account_id IS NOT NULL AND start_date <= '2024-03-31' AND end_date >= '2024-02-01'
) s
