-- Fresh subtotals inside the lagged window, and the report's own 'all' rows outside it.
-- uses: retention_load, retention_subtotals
FROM retention_subtotals WHERE stats_day >= '2024-02-29' AND stats_day < '2024-03-31'
UNION ALL
SELECT stats_day, country, platform, media_source, installs
FROM retention_load
WHERE 'all' IN (country, media_source) AND (stats_day < '2024-02-29' OR stats_day >= '2024-03-31')
