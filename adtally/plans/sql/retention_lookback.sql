-- Current rows for the trailing 30 days, and the first close's for all others.
-- uses: retention_load, first_close_retention
FROM retention_load WHERE stats_day BETWEEN '2024-03-01' AND '2024-03-31'
UNION ALL
FROM first_close_retention WHERE stats_day NOT BETWEEN '2024-03-01' AND '2024-03-31'
