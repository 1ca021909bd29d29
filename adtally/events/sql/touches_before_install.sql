-- Each user's clicks and impressions on an ad up to their install.
-- uses: logged_events, first_installs
SELECT e.* EXCLUDE (stats_day), i.stats_day, i.ad_id AS claimed_ad_id,
  (epoch_us(i.ts) - epoch_us(e.ts)) / 1e6 AS seconds_before
FROM first_installs i
JOIN logged_events e ON e.user_id = i.user_id AND e.ts <= i.ts
WHERE e.event_type IN ('click', 'impression') AND e.ad_id IS NOT NULL
