-- Each install cohort's size and its users with a session at every age from 1 to 30.
-- uses: logged_events, first_installs
SELECT i.stats_day AS cohort_day, platform, age, count(*) AS cohort_size,
  count(s.user_id) AS retained
FROM (SELECT *, unnest(range(1, 31))::INT AS age FROM first_installs) i
LEFT JOIN (SELECT DISTINCT user_id, stats_day FROM logged_events WHERE event_type = 'session') s
  ON s.user_id = i.user_id AND s.stats_day = i.stats_day + age
GROUP BY ALL
