-- The retention table as it stood at the first close.
WITH retention_reports AS (
  FROM main.retention_reports WHERE fetched_at < TIMESTAMPTZ '2024-03-25 00:00:00+00'
)
FROM (
-- insert: retention_load
)
