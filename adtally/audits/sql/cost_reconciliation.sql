-- Cost as loaded, after merging equal rows, and after repeating rows per code.
-- uses: network_spend_rows, coded_spend_rows
SELECT network, account_id, stats_day, loaded::DECIMAL(29, 6) AS loaded_cost,
  (loaded - kept)::DECIMAL(29, 6) AS merged_cost, (coded - kept)::DECIMAL(29, 6) AS repeated_cost,
  coded::DECIMAL(29, 6) AS unified_cost
FROM (SELECT network, account_id, stats_day, coalesce(sum(cost), 0) AS loaded
      FROM network_spend_rows GROUP BY ALL)
NATURAL JOIN (SELECT network, account_id, stats_day, coalesce(sum(cost), 0) AS kept
              FROM (SELECT DISTINCT * FROM network_spend_rows) GROUP BY ALL)
NATURAL JOIN (SELECT network, account_id, stats_day, coalesce(sum(cost), 0) AS coded
              FROM coded_spend_rows GROUP BY ALL)
