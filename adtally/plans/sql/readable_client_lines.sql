-- The readable data lines outside the managers' own files.
-- uses: judged_search_lines
SELECT *, f[2] AS campaign_id, f[3] AS campaign_name, f[4] AS campaign_state, f[5] AS account_name
FROM judged_search_lines
WHERE is_data AND verdict = 'ok'
  AND replace(account_id, '-', '') NOT IN (SELECT replace(mcc, '-', '') FROM judged_search_lines)
