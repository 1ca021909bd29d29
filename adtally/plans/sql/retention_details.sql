-- Retention rows without an 'all' of their own.
-- uses: retention_load
FROM retention_load
WHERE country IS DISTINCT FROM 'all' AND media_source IS DISTINCT FROM 'all'
