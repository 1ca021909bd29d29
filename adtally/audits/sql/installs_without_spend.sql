-- Report rows that match no spend row of their day.
-- uses: attribution_ads_load, search_daily_load, social_daily_load
SELECT stats_day, media_source, reason, count(*) AS report_rows,
  coalesce(sum(installs), 0)::BIGINT AS installs,
  coalesce(sum(revenue), 0)::DECIMAL(29, 6) AS revenue
FROM (
  SELECT *,
    CASE WHEN campaign_id IS NULL AND ad_id IS NULL THEN 'no_ids'
         WHEN campaign_id IN (SELECT campaign_id FROM search_daily_load)
           OR ad_id IN (SELECT ad_id FROM social_daily_load) THEN 'other_day'
         ELSE 'unknown_ids' END AS reason
  FROM attribution_ads_load
  ANTI JOIN search_daily_load USING (stats_day, campaign_id)
  ANTI JOIN social_daily_load USING (stats_day, ad_id)
)
GROUP BY ALL
