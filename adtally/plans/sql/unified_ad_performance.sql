-- Coded spend with the day's installs of its campaign (search) or ad (social).
-- uses: coded_spend_rows, install_rollups
SELECT s.* EXCLUDE (network, code, media_source), af_install, af_day1, code, media_source
FROM coded_spend_rows s
LEFT JOIN install_rollups r ON r.stats_day = s.stats_day
  AND r.level = if(network = 'search', 'campaign', 'ad')
  AND r.entity_id = if(network = 'search', campaign_id, ad_id)
