-- An ad's daily installs split over its countries by largest remainder.
-- uses: social_daily_load, install_rollups
WITH countries AS (
  SELECT stats_day, ad_id, if(upper(country) = 'UK', 'GB', country) AS country,
    coalesce(sum(spend), 0)::DECIMAL(29, 6) AS cost,
    coalesce(sum(impressions), 0)::BIGINT AS impressions
  FROM social_daily_load WHERE ad_id IS NOT NULL GROUP BY 1, 2, 3
), weighted AS (
  SELECT c.*, af_install AS installs, af_day1 AS returned,
    if(sum(impressions) OVER ad = 0, 1, impressions)::HUGEINT AS part,
    if(sum(impressions) OVER ad = 0, count(*) OVER ad, sum(impressions) OVER ad) AS whole
  FROM countries c
  LEFT JOIN install_rollups r ON level = 'ad' AND entity_id = ad_id AND r.stats_day = c.stats_day
  WINDOW ad AS (PARTITION BY c.stats_day, ad_id)
)
SELECT stats_day, ad_id, country, cost, impressions,
  (installs * part // whole
   + (row_number() OVER (ad ORDER BY installs * part % whole DESC, country NULLS LAST)
      <= installs - sum(installs * part // whole) OVER ad)::INT)::BIGINT AS af_install,
  (returned * part // whole
   + (row_number() OVER (ad ORDER BY returned * part % whole DESC, country NULLS LAST)
      <= returned - sum(returned * part // whole) OVER ad)::INT)::BIGINT AS af_day1
FROM weighted
WINDOW ad AS (PARTITION BY stats_day, ad_id)
