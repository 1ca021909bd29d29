-- After each run, the control totals of one load over all that has been delivered.
-- uses: totals_before_delay, totals_without_delayed, control_totals
SELECT 1 AS run, * FROM totals_before_delay
UNION ALL SELECT 2, * FROM totals_without_delayed
UNION ALL SELECT 3, * FROM control_totals
