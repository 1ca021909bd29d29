-- The lines of the conversion files, typed.
-- uses: readable_client_lines
SELECT stats_day, campaign_id, campaign_name, campaign_state, account_name,
  f[6]::DECIMAL(18, 2) AS conversions, f[7] AS conversion_name, mcc
FROM readable_client_lines
WHERE kind = 'conversion'
