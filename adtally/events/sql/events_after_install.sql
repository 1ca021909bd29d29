-- Each user's install beside every event from then on, the install itself included.
-- uses: logged_events, first_installs
SELECT i.* EXCLUDE (event_type, revenue)
    REPLACE (if(i.ad_id IS NULL, 'organic', i.media_source) AS media_source),
  e.event_type, e.revenue, e.stats_day - i.stats_day AS age
FROM first_installs i
JOIN logged_events e ON e.user_id = i.user_id AND e.ts >= i.ts
