-- The responses that are not good.
-- uses: judged_responses
SELECT response_id, endpoint, ad_account_id, campaign_id, start_day, verdict,
  doc ->> 'error_code' AS error_code, doc ->> 'debug_message' AS debug_message
FROM judged_responses
WHERE verdict <> 'ok'
