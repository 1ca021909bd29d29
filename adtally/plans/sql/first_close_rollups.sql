-- The rollups as they stood at the first close.
WITH attribution_reports AS (
  FROM main.attribution_reports WHERE fetched_at < TIMESTAMPTZ '2024-03-25 00:00:00+00'
)
FROM (
-- insert: install_rollups
)
