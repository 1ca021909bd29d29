-- Every record that the social load keeps, flattened, before the latest of each key is chosen.
-- uses: judged_insights
WITH picked AS (
  SELECT *,
    [a.value FOR a IN actions IF a.action_type = 'video_view'][-1] AS action_video_view,
    [a.value FOR a IN actions IF a.action_type = 'mobile_app_install'][-1]
      AS action_mobile_app_install,
    [a.value FOR a IN actions IF a.action_type = 'link_click'][-1] AS action_link_click,
    [a.value FOR a IN unique_actions IF a.action_type = 'link_click'][-1] AS uniq_action_link_click
  FROM judged_insights
  WHERE verdict = 'ok' AND in_period AND on_roster
)
SELECT account_id, adset_id, ad_id, stats_day, country,
  CASE upper(string_split(campaign_name, '_')[2]) WHEN 'ANDR' THEN 0 WHEN 'IOS' THEN 1 ELSE 2 END
    AS platform,
  campaign_id, ad_name, adset_name, account_name, campaign_name,
  nullif(spend, '')::DECIMAL(19, 6) AS spend, nullif(impressions, '')::BIGINT AS impressions,
  coalesce(try_cast(regexp_extract(COLUMNS('.*action_.*'), '^\d{1,15}$') AS BIGINT), 0) AS "\0",
  seq, delivery_info
FROM picked
