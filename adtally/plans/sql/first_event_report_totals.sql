-- The totals of the event reports as they were first stored.
WITH ad_events AS (FROM main.ad_events WHERE received_at < TIMESTAMPTZ '2024-03-04 00:00:00+00')
FROM (
-- insert: event_report_totals
)
