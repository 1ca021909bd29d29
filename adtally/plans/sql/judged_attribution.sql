-- The ad report's rows with their day and verdict.
WITH dated AS (
  SELECT *, CASE
    WHEN regexp_matches(install_time, '^0000|, 0000$') THEN NULL
    WHEN regexp_full_match(install_time, '(\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?)([T ]\d\d?:\d\d.*)?')
      THEN try_strptime(replace(regexp_extract(install_time, '^[^T ]+'), '/', '-'), '%Y-%m-%d')
    WHEN regexp_full_match(install_time, '\d{8}') THEN try_strptime(install_time, '%Y%m%d')
    WHEN regexp_full_match(install_time, '[A-Z][a-z]{2} \d\d?, \d{4}')
      THEN try_strptime(install_time, '%b %d, %Y')
  END::DATE AS stats_day,
    [installs, retention_day_1, linkd_conn_uniq_user, linkd_conn_event_counter,
     complete_reg_uniq_user, complete_reg_event_counter, purchase_uniq_user,
     purchase_event_counter] AS counts
  FROM attribution_reports
)
SELECT * EXCLUDE (counts),
  CASE
    WHEN concat(install_time, media_source, campaign_name, campaign_id, adset_name, adset_id,
                ad_name, ad_id, channel, array_to_string(counts, ''), revenue) = '' THEN 'empty'
    WHEN stats_day IS NULL THEN 'bad_day'
    WHEN list_bool_or([NOT regexp_full_match(n, '\d{0,15}') FOR n IN counts])
      OR NOT regexp_full_match(revenue, '(-?\d{1,12}(\.\d{1,6})?)?') THEN 'bad_number'
    WHEN stats_day < from_day OR stats_day > to_day THEN 'out_of_range'
    ELSE 'ok'
  END AS verdict
FROM dated
