-- Installs, next-day users, in-app events and revenue per install day and ad.
-- uses: events_after_install
SELECT stats_day, media_source, campaign_name, campaign_id, adset_name, adset_id, ad_name, ad_id,
  channel, count(DISTINCT user_id) AS installs,
  count(DISTINCT user_id) FILTER (event_type = 'session' AND age = 1) AS retention_day_1,
  count(DISTINCT user_id) FILTER (event_type = 'af_custom_event_linkd_connect')
    AS linkd_conn_uniq_user,
  count(*) FILTER (event_type = 'af_custom_event_linkd_connect') AS linkd_conn_event_counter,
  count(DISTINCT user_id) FILTER (event_type = 'af_complete_registration')
    AS complete_reg_uniq_user,
  count(*) FILTER (event_type = 'af_complete_registration') AS complete_reg_event_counter,
  count(DISTINCT user_id) FILTER (event_type = 'af_purchase') AS purchase_uniq_user,
  count(*) FILTER (event_type = 'af_purchase') AS purchase_event_counter,
  coalesce(sum(revenue) FILTER (event_type = 'af_purchase'), 0)::DECIMAL(19, 6) AS revenue,
  platform
FROM events_after_install
GROUP BY ALL
