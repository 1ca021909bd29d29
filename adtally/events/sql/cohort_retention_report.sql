-- Installs, registrations and returning users per install cohort.
-- uses: events_after_install
SELECT stats_day, media_source, partner, campaign_name, country,
  count(DISTINCT user_id) AS installs,
  count(DISTINCT user_id) FILTER (event_type = 'af_complete_registration')
    AS complete_reg_uniq_user,
  count(*) FILTER (event_type = 'af_complete_registration') AS complete_reg_event_counter,
  count(DISTINCT user_id) FILTER (event_type = 'session' AND age = 1) AS retention_day_1,
  count(DISTINCT user_id) FILTER (event_type = 'session' AND age = 7) AS retention_day_7,
  count(DISTINCT user_id) FILTER (event_type = 'session' AND age = 14) AS retention_day_14,
  count(DISTINCT user_id) FILTER (event_type = 'session' AND age = 30) AS retention_day_30,
  platform
FROM events_after_install
GROUP BY ALL
