-- Each report file against its totals line.
-- uses: judged_search_lines
WITH files AS (
  SELECT path, kind, count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND verdict <> 'ok') AS bad_lines,
    last(is_totals ORDER BY line_no) AS ends_in_totals, last(f ORDER BY line_no) AS totals,
    coalesce(list(f) FILTER (is_data AND verdict = 'ok'), []) AS readable
  FROM judged_search_lines GROUP BY ALL
), compared AS (
  SELECT *, [
    (regexp_full_match(totals[i], if(kind = 'campaign', '\d{1,15}', '-?\d{1,12}(\.\d{1,2})?'))
     AND try_cast(totals[i] AS DECIMAL(28, 2))
       = coalesce(list_sum([r[i]::DECIMAL(28, 2) FOR r IN readable]), 0)) IS TRUE
    FOR i IN if(kind = 'campaign', [7, 8, 9], [6])] AS agrees
  FROM files
)
SELECT path, kind, data_lines, bad_lines,
  CASE WHEN NOT ends_in_totals THEN 'truncated'
       WHEN len(totals) = if(kind = 'campaign', 9, 7) AND list_bool_and(agrees) THEN 'ok'
       ELSE 'mismatch' END AS status,
  if(kind = 'campaign', replace(path, 'mcc_', 'mcc_fix_'), replace(path, 'fix_', ''))
    IN (SELECT path FROM files) AS has_companion
FROM compared
