-- People per campaign and number of impressions.
-- uses: logged_events
SELECT campaign_id, frequency, count(*) AS users, count(*) FILTER (clicked) AS clickers,
  count(*) FILTER (installed) AS installers,
  (sum(count(*)) OVER (PARTITION BY campaign_id ORDER BY frequency DESC))::BIGINT AS reach_at_least
FROM (
  SELECT campaign_id, user_id, count(*) FILTER (event_type = 'impression') AS frequency,
    bool_or(event_type = 'click') AS clicked, bool_or(event_type = 'install') AS installed
  FROM logged_events WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL
)
WHERE frequency > 0
GROUP BY campaign_id, frequency
