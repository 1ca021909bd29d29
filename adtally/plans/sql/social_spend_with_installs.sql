-- Distinct social rows with their ad's installs.
-- uses: network_spend_rows, daily_ad_installs
SELECT DISTINCT * EXCLUDE (network)
FROM network_spend_rows LEFT JOIN daily_ad_installs USING (stats_day, ad_id)
WHERE network = 'social'
