-- Each day's campaigns, from the accounts' latest good lists.
-- uses: judged_responses
WITH lists AS (
  SELECT start_day, response_id, json_extract(doc, '$.campaigns[*].campaign') AS entries
  FROM judged_responses
  WHERE verdict = 'ok' AND endpoint = 'campaigns'
  QUALIFY response_id = max(response_id) OVER (PARTITION BY start_day, ad_account_id)
)
SELECT start_day AS day, e ->> 'id' AS campaign_id, e ->> 'ad_account_id' AS ad_account_id,
  e ->> 'name' AS name, e ->> 'status' AS status, e ->> 'objective' AS objective,
  e ->> 'start_time' AS campaign_start_time, e ->> 'created_at' AS created_at,
  e ->> 'updated_at' AS updated_at, e ->> '$.measurement_spec.android_app_url' AS android_app_url,
  e ->> '$.measurement_spec.ios_app_id' AS ios_app_id
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS place FROM lists)
WHERE campaign_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY start_day, campaign_id ORDER BY response_id DESC, place DESC) = 1
