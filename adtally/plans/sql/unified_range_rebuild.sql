-- The first close outside the reopened days; inside them, current spend with the merged rollups.
-- uses: first_close_fact, coded_spend_rows, install_rollups_upsert
FROM first_close_fact WHERE stats_day NOT BETWEEN '2024-03-14' AND '2024-03-31'
UNION ALL
SELECT s.* EXCLUDE (network, code, media_source), af_install, af_day1, code, media_source
FROM coded_spend_rows s
LEFT JOIN install_rollups_upsert r ON r.stats_day = s.stats_day
  AND r.level = if(network = 'search', 'campaign', 'ad')
  AND r.entity_id = if(network = 'search', campaign_id, ad_id)
WHERE s.stats_day BETWEEN '2024-03-14' AND '2024-03-31'
