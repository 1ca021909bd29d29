-- The latest readable records of which the load has no row.
-- uses: judged_insights, social_daily_load
SELECT account_id, campaign_id, if(on_roster, 'bad_name', 'off_roster') AS reason,
  count(*) AS records, min(stats_day) AS first_day, max(stats_day) AS last_day,
  coalesce(sum(try_cast(spend AS DECIMAL(19, 6))), 0)::DECIMAL(29, 6) AS spend
FROM (
  FROM judged_insights WHERE verdict IN ('ok', 'bad_name') AND in_period
  QUALIFY seq = max(seq) OVER (
    PARTITION BY account_id, campaign_id, adset_id, ad_id, stats_day, country)
) r
ANTI JOIN social_daily_load l ON l.account_id = r.account_id AND l.stats_day = r.stats_day
  AND [l.campaign_id, l.adset_id, l.ad_id, l.country]
    IS NOT DISTINCT FROM [r.campaign_id, r.adset_id, r.ad_id, r.country]
GROUP BY ALL
