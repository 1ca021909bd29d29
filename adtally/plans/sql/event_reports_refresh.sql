-- March from all events, and the other days as they were first stored.
-- uses: first_event_report_totals, event_report_totals
FROM event_report_totals WHERE stats_day BETWEEN '2024-03-01' AND '2024-03-31'
UNION ALL FROM first_event_report_totals WHERE stats_day NOT BETWEEN '2024-03-01' AND '2024-03-31'
