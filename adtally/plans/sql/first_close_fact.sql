-- The unified fact as it stood at the first close.
WITH attribution_reports AS (
  FROM main.attribution_reports WHERE fetched_at < TIMESTAMPTZ '2024-03-25 00:00:00+00'
), search_report_lines AS (
  FROM main.search_report_lines WHERE fetched_at < TIMESTAMPTZ '2024-03-25 00:00:00+00'
), social_insights AS (
  FROM main.social_insights WHERE fetched_at < TIMESTAMPTZ '2024-03-25 00:00:00+00'
)
FROM (
-- insert: unified_ad_performance
)
