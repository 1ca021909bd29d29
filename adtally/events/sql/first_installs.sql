-- Each user's earliest install event.
-- uses: logged_events
FROM logged_events
WHERE event_type = 'install' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1
