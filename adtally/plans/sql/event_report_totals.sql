-- Row counts and control totals of the six event reports, per day.
-- uses: cohort_retention_report, ad_kpi_report, campaign_performance_report
-- uses: conversions_by_name_report, ad_insights_report, local_day_stats_report
SELECT report_name, stats_day, count(*) AS row_count, sum(a)::BIGINT AS first_total,
  sum(b)::DECIMAL(29, 6) AS second_total
FROM (
  SELECT 'cohort_retention_report', stats_day, installs, retention_day_7::DECIMAL(29, 6)
  FROM cohort_retention_report
  UNION ALL SELECT 'ad_kpi_report', stats_day, installs, revenue FROM ad_kpi_report
  UNION ALL SELECT 'campaign_performance_report', stats_day, impressions, cost_micros
  FROM campaign_performance_report
  UNION ALL SELECT 'conversions_by_name_report', stats_day, conversions, conversions * counted::INT
  FROM conversions_by_name_report
  UNION ALL SELECT 'ad_insights_report', stats_day, reach, spend FROM ad_insights_report
  UNION ALL SELECT 'local_day_stats_report', local_day, total_installs, spend_micros
  FROM local_day_stats_report
) figures(report_name, stats_day, a, b)
GROUP BY ALL
