-- Four ways to share each install among the clicks of the week before it.
-- uses: touches_before_install
SELECT stats_day, campaign_id, count(*) AS touches,
  count(*) FILTER (place = 1) AS first_click, count(*) FILTER (place = clicks) AS last_click,
  sum(1 / clicks) AS linear, sum(decayed) AS time_decay
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS place,
    count(*) OVER (PARTITION BY user_id) AS clicks, pow(2, -seconds_before / 86400) AS weight,
    weight / sum(weight) OVER (PARTITION BY user_id) AS decayed
  FROM touches_before_install
  WHERE event_type = 'click' AND campaign_id IS NOT NULL AND seconds_before <= 168 * 3600
)
GROUP BY ALL
