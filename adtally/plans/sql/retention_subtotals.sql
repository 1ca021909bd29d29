-- Installs with one, two or all three dimensions replaced by 'all'.
-- uses: retention_details
SELECT stats_day,
  if(mask & 1 > 0, 'all', country) AS country,
  if(mask & 2 > 0, 'all', platform) AS platform,
  if(mask & 4 > 0, 'all', media_source) AS media_source,
  sum(installs)::BIGINT AS installs
FROM (SELECT *, unnest(range(1, 8)) AS mask FROM retention_details
      WHERE country IS NOT NULL AND media_source IS NOT NULL)
GROUP BY 1, 2, 3, 4
