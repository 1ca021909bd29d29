-- Every line of a report file, split into fields and judged as if it were a data line.
WITH split AS (
  SELECT *,
    if(path LIKE '%fix%', 'conversion', 'campaign') AS kind,
    regexp_extract(path, '_([\d-]+)/', 1) AS mcc,
    regexp_extract(path, '([\d-]+)\.csv', 1) AS account_id,
    line_no > 2 AND line LIKE 'Total,%' AS is_totals,
    line_no > 2 AND line NOT LIKE 'Total,%' AS is_data,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
      [nullif(if(x LIKE '"%', replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"'), x), '')
       FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
    END AS f
  FROM search_report_lines
  WHERE regexp_full_match(path, '\d{8}/mcc_(fix_)?[\d-]+/[\d-]+\.csv')
), dated AS (
  SELECT *, CASE
    WHEN regexp_matches(f[1], '^0000|, 0000$') THEN NULL
    WHEN regexp_full_match(f[1], '(\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?)([T ]\d\d?:\d\d.*)?')
      THEN try_strptime(replace(regexp_extract(f[1], '^[^T ]+'), '/', '-'), '%Y-%m-%d')
    WHEN regexp_full_match(f[1], '\d{8}') THEN try_strptime(f[1], '%Y%m%d')
    WHEN regexp_full_match(f[1], '[A-Z][a-z]{2} \d\d?, \d{4}')
      THEN try_strptime(f[1], '%b %d, %Y')
  END::DATE AS stats_day
  FROM split
)
SELECT *,
  CASE
    WHEN len(f) IS DISTINCT FROM if(kind = 'campaign', 9, 7) THEN 'bad_layout'
    WHEN stats_day IS NULL THEN 'bad_day'
    WHEN kind = 'campaign' AND list_bool_or([NOT regexp_full_match(n, '\d{1,15}') FOR n IN f[6:9]])
      OR kind = 'conversion' AND NOT regexp_full_match(f[6], '-?\d{1,12}(\.\d{1,2})?')
      THEN 'bad_number'
    ELSE 'ok'
  END AS verdict
FROM dated
