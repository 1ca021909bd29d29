-- Listed campaigns with their figures, unit costs and name tokens.
-- uses: story_listed_campaigns, story_first_buckets
WITH joined AS (
  SELECT *,
    if(len(string_split(name, '_')) >= 5, string_split(name, '_'), repeat(['UNKNOWN'], 5)) AS token
  FROM story_listed_campaigns JOIN story_first_buckets USING (day, campaign_id)
)
SELECT ad_account_id, status, campaign_start_time, name, created_at, updated_at, android_app_url,
  ios_app_id, objective, campaign_id, paid_impressions, total_installs, orig_spend, swipes_ups,
  (orig_spend * 0.000001)::DECIMAL(19, 6) AS spend,
  if(paid_impressions = 0, 0, orig_spend / 1e3 / paid_impressions) AS paid_ecpm,
  if(swipes_ups = 0, 0, orig_spend / 1e6 / swipes_ups) AS ecpsu,
  if(total_installs = 0, 0, orig_spend / 1e6 / total_installs) AS ecpi,
  token[3] AS country, token[5] AS your_code, token[4] AS account_id, upper(token[2]) AS os, day
FROM joined
