-- Attributed installs per day and campaign.
-- uses: install_rollups
SELECT stats_day, entity_id AS campaign_id, af_install, af_day1
FROM install_rollups WHERE level = 'campaign'
