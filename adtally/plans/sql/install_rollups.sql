-- Daily installs per ad and per campaign.
-- uses: attribution_ads_load
SELECT level, stats_day, entity_id,
  sum(installs)::BIGINT AS af_install, sum(retention_day_1)::BIGINT AS af_day1
FROM (SELECT *, unnest(['ad', 'campaign']) AS level, unnest([ad_id, campaign_id]) AS entity_id
      FROM attribution_ads_load)
GROUP BY ALL
