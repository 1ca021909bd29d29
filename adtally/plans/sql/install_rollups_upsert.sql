-- The current rollups, and the first close's for keys that have vanished since.
-- uses: install_rollups, first_close_rollups
FROM install_rollups
UNION ALL
FROM first_close_rollups old ANTI JOIN install_rollups new
  ON old.level = new.level AND old.stats_day = new.stats_day
  AND old.entity_id IS NOT DISTINCT FROM new.entity_id
