-- Attributed installs per day and ad.
-- uses: install_rollups
SELECT stats_day, entity_id AS ad_id, af_install, af_day1 FROM install_rollups WHERE level = 'ad'
