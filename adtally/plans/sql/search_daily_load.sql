-- The lines of the campaign files, typed and corrected.
-- uses: readable_client_lines, counted_search_conversions
SELECT stats_day, campaign_id, campaign_name, campaign_state, account_name,
  f[6]::BIGINT AS budget, f[7]::BIGINT AS impressions, f[8]::BIGINT AS clicks, conversions,
  (f[9]::BIGINT * 0.000001)::DECIMAL(19, 6) AS cost,
  coalesce(string_split(campaign_name, '-')[3], 'UNKOWN') AS country, mcc, account_id,
  (SELECT max(if(lower(p.platform) = 'ios', 1, 0))
   FROM account_platforms p WHERE p.account_id = l.account_id) AS platform
FROM readable_client_lines l
LEFT JOIN counted_search_conversions USING (stats_day, campaign_id)
WHERE kind = 'campaign'
