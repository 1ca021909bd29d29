-- The social records with their day and verdict, and whether their account is on the roster.
WITH dated AS (
  SELECT *, CASE
    WHEN regexp_matches(date_start, '^0000|, 0000$') THEN NULL
    WHEN regexp_full_match(date_start, '(\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?)([T ]\d\d?:\d\d.*)?')
      THEN try_strptime(replace(regexp_extract(date_start, '^[^T ]+'), '/', '-'), '%Y-%m-%d')
    WHEN regexp_full_match(date_start, '\d{8}') THEN try_strptime(date_start, '%Y%m%d')
    WHEN regexp_full_match(date_start, '[A-Z][a-z]{2} \d\d?, \d{4}')
      THEN try_strptime(date_start, '%b %d, %Y')
  END::DATE AS stats_day
  FROM social_insights
)
SELECT *,
  CASE
    WHEN stats_day IS NULL THEN 'bad_day'
    WHEN NOT regexp_full_match(spend, '(-?\d{1,12}(\.\d{1,6})?)?')
      OR NOT regexp_full_match(impressions, '\d{0,15}') THEN 'bad_number'
    WHEN contains(campaign_name, '_') THEN 'ok'
    ELSE 'bad_name'
  END AS verdict,
  stats_day BETWEEN '2024-02-01' AND '2024-03-31' AS in_period,
  EXISTS (FROM account_roster r WHERE r.account_id = dated.account_id
          AND start_date <= '2024-03-31' AND end_date >= '2024-02-01') AS on_roster
FROM dated
