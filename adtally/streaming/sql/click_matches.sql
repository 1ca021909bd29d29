-- Every install with each of its user's clicks in the 168 hours up to it.
-- uses: logged_events
SELECT i.event_id AS install_event_id, c.event_id AS click_event_id, i.user_id, c.ad_id,
  (epoch_us(i.ts) - epoch_us(c.ts)) // 1000000 AS delay_seconds,
  (c.ad_id = i.ad_id) IS TRUE AS claimed
FROM logged_events i
JOIN logged_events c ON c.user_id = i.user_id AND c.ts BETWEEN i.ts - INTERVAL 168 HOUR AND i.ts
WHERE i.event_type = 'install' AND c.event_type = 'click'
