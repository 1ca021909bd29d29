-- The last click within a week of each install or else the last impression within a day.
-- uses: first_installs, touches_before_install
SELECT user_id, i.ts AS install_ts, i.ad_id AS claimed_ad_id,
  coalesce(t.event_type, 'organic') AS touch_type, t.event_id AS touch_event_id,
  t.ad_id AS credited_ad_id, t.ad_id IS NOT DISTINCT FROM i.ad_id AS agrees
FROM first_installs i
LEFT JOIN (
  FROM touches_before_install
  WHERE seconds_before <= 3600 * if(event_type = 'click', 168, 24)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_type, ts DESC, event_id DESC) = 1
) t USING (user_id)
