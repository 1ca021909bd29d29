-- Verdict counts per feed and day of delivery.
-- uses: judged_attribution, judged_retention, judged_search_lines, judged_insights
-- uses: judged_responses
SELECT feed, timezone('UTC', fetched_at)::DATE AS fetched_day, verdict, count(*) AS row_count
FROM (
  SELECT 'attribution_reports' AS feed, fetched_at, verdict FROM judged_attribution
  UNION ALL SELECT 'retention_reports', fetched_at, verdict FROM judged_retention
  UNION ALL SELECT 'search_report_lines', fetched_at, verdict FROM judged_search_lines WHERE is_data
  UNION ALL SELECT 'social_insights', fetched_at, verdict FROM judged_insights
  UNION ALL SELECT 'story_responses', fetched_at, verdict FROM judged_responses
)
GROUP BY ALL
