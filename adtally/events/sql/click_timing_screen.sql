-- Delays between an install and the last click on the ad that claims it, per campaign.
-- uses: first_installs, touches_before_install
SELECT campaign_id, count(*) AS installs, count(delay) AS timed,
  count(*) FILTER (delay < 10) AS too_fast, count(*) FILTER (delay > 86400) AS too_slow,
  CASE WHEN timed < 5 THEN 'too_few' WHEN too_fast > timed / 2 THEN 'injection'
       WHEN too_slow > timed / 2 THEN 'flooding' ELSE 'ok' END AS verdict
FROM first_installs
LEFT JOIN (
  SELECT user_id, min(seconds_before) AS delay FROM touches_before_install
  WHERE event_type = 'click' AND ad_id = claimed_ad_id GROUP BY ALL
) USING (user_id)
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
