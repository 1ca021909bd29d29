-- Failures per account and day, and the zone last named by a time zone error.
-- uses: judged_responses
WITH errors AS (
  SELECT *,
    ((doc ->> 'request_status') = 'ERROR' AND (doc ->> 'error_code') = 'E1008') IS TRUE
      AS wrong_zone,
    CASE WHEN NOT wrong_zone THEN NULL
         WHEN contains(doc ->> 'debug_message', 'Asia/Shanghai') THEN 'Asia/Shanghai'
         WHEN contains(doc ->> 'debug_message', 'America/Los_Angeles') THEN 'America/Los_Angeles'
    END AS named
  FROM judged_responses
), days AS (
  SELECT ad_account_id, start_day AS day, count(*) FILTER (wrong_zone) AS zone_errors,
    count(*) FILTER (NOT wrong_zone AND verdict <> 'ok') AS other_failures
  FROM errors GROUP BY ALL
), zoned AS (
  SELECT *, coalesce((
    SELECT named FROM errors e
    WHERE e.ad_account_id = d.ad_account_id AND e.start_day <= d.day AND named IS NOT NULL
    ORDER BY start_day DESC, response_id DESC LIMIT 1), 'America/Los_Angeles') AS time_zone
  FROM days d
)
SELECT *, timezone(time_zone, day::TIMESTAMP) AS day_start,
  timezone(time_zone, (day + 1)::TIMESTAMP) AS day_end
FROM zoned
