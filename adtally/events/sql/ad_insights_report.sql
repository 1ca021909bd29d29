-- Spend, reach and action lists per day, ad and country.
-- uses: logged_events
WITH used AS (
  SELECT *, CASE event_type WHEN 'click' THEN 'link_click' WHEN 'install' THEN 'mobile_app_install'
                            ELSE event_type END AS action_type
  FROM logged_events
  WHERE ad_id IS NOT NULL AND event_type IN ('impression', 'click', 'video_view', 'install')
), lists AS (
  SELECT stats_day, ad_id, country,
    list({action_type: action_type, value: times::VARCHAR} ORDER BY action_type) AS actions,
    list({action_type: action_type, value: people::VARCHAR} ORDER BY action_type)
      FILTER (people > 0) AS unique_actions
  FROM (SELECT stats_day, ad_id, country, action_type, count(*) AS times,
          count(DISTINCT user_id) AS people
        FROM used WHERE event_type <> 'impression' GROUP BY ALL)
  GROUP BY ALL
), records AS (
  SELECT stats_day, account_id, campaign_id, adset_id, ad_id, country,
    (coalesce(sum(cost_micros), 0)::BIGINT * 0.000001)::DECIMAL(19, 6) AS spend,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(DISTINCT user_id) FILTER (event_type = 'impression') AS reach
  FROM used GROUP BY ALL
)
SELECT r.*, coalesce(actions, []) AS actions, coalesce(unique_actions, []) AS unique_actions
FROM records r
LEFT JOIN lists l
  ON l.stats_day = r.stats_day AND l.ad_id = r.ad_id AND l.country IS NOT DISTINCT FROM r.country
