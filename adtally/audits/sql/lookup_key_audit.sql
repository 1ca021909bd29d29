-- Lookup keys that are repeated, and keys in use that are missing.
-- uses: search_daily_load, social_daily_load, search_conversions_load
WITH listed(lookup, lookup_key, n) AS (
  SELECT 'account_codes', account_id, count(DISTINCT (code, media_source))
  FROM account_codes GROUP BY ALL
  UNION ALL SELECT 'account_platforms', account_id, count(*) FROM account_platforms GROUP BY ALL
  UNION ALL SELECT 'conversion_types', lower(conversion_name), count(*) FILTER (is_cal = 1)
  FROM conversion_types GROUP BY ALL
), mentions(lookup, lookup_key) AS (
  SELECT 'account_codes', account_id FROM search_daily_load
  UNION ALL SELECT 'account_codes', account_id FROM social_daily_load
  UNION ALL SELECT 'account_platforms', account_id FROM search_daily_load
  UNION ALL SELECT 'conversion_types', lower(conversion_name) FROM search_conversions_load
)
SELECT lookup, lookup_key, if(n IS NULL, 'missing', 'repeated') AS finding,
  coalesce(n, 0) AS entries, coalesce(uses, 0) AS used_rows
FROM listed
FULL JOIN (SELECT *, count(*) AS uses FROM mentions GROUP BY ALL) USING (lookup, lookup_key)
WHERE lookup_key IS NOT NULL AND (n IS NULL OR n > 1)
