-- The story responses with their parsed body and verdict.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS doc
  FROM story_responses
)
SELECT *,
  CASE WHEN doc IS NULL THEN 'bad_json'
       WHEN (doc ->> 'request_status') = 'SUCCESS' THEN 'ok'
       ELSE 'failed' END AS verdict
FROM parsed
