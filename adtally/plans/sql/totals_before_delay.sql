-- The control totals of the deliveries before the delayed week.
WITH attribution_reports AS (
  FROM main.attribution_reports WHERE timezone('UTC', fetched_at)::DATE < '2024-03-18'
), retention_reports AS (
  FROM main.retention_reports WHERE timezone('UTC', fetched_at)::DATE < '2024-03-18'
), search_report_lines AS (
  -- A line that has not come yet stays as a title line, so that its path still names a manager.
  SELECT * REPLACE (if(timezone('UTC', fetched_at)::DATE < '2024-03-18', line_no, 1) AS line_no)
  FROM main.search_report_lines
), social_insights AS (
  FROM main.social_insights WHERE timezone('UTC', fetched_at)::DATE < '2024-03-18'
), story_responses AS (
  FROM main.story_responses WHERE timezone('UTC', fetched_at)::DATE < '2024-03-18'
)
FROM (
-- insert: control_totals
)
