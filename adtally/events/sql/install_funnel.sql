-- Users who reach each step, in order, within 168 hours of their install.
-- uses: logged_events, first_installs
SELECT campaign_id, platform, count(*) AS installs, count(registered_at) AS registered,
  count(connected_at) AS connected, count(purchased_at) AS purchased
FROM (SELECT *, ts + INTERVAL 168 HOUR AS deadline FROM first_installs) i
JOIN LATERAL (
  SELECT min(e.ts) AS registered_at FROM logged_events e
  WHERE e.user_id = i.user_id AND e.event_type = 'af_complete_registration'
    AND e.ts BETWEEN i.ts AND deadline) ON true
JOIN LATERAL (
  SELECT min(e.ts) AS connected_at FROM logged_events e
  WHERE e.user_id = i.user_id AND e.event_type = 'af_custom_event_linkd_connect'
    AND e.ts BETWEEN registered_at AND deadline) ON true
JOIN LATERAL (
  SELECT min(e.ts) AS purchased_at FROM logged_events e
  WHERE e.user_id = i.user_id AND e.event_type = 'af_purchase'
    AND e.ts BETWEEN connected_at AND deadline) ON true
GROUP BY ALL
