-- Distinct search rows with their campaign's installs.
-- uses: network_spend_rows, daily_campaign_installs
SELECT DISTINCT * EXCLUDE (network)
FROM network_spend_rows LEFT JOIN daily_campaign_installs USING (stats_day, campaign_id)
WHERE network = 'search'
