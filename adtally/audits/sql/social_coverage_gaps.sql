-- Runs of days in use without a readable record.
-- uses: account_day_spine, judged_insights
SELECT account_id, min(stats_day) AS gap_start, max(stats_day) AS gap_end, count(*)::INT AS days
FROM (
  SELECT *, stats_day - (row_number() OVER (PARTITION BY account_id ORDER BY stats_day))::INT AS run
  FROM account_day_spine
  ANTI JOIN (FROM judged_insights WHERE verdict IN ('ok', 'bad_name')) USING (account_id, stats_day)
  WHERE in_use
)
GROUP BY account_id, run
