-- A version for every listing that differs from the campaign's listing before.
-- uses: story_listed_campaigns
WITH versions AS (
  SELECT campaign_id, (row_number() OVER by_day)::INT AS version, name, status, objective,
    day AS valid_from, lead(day) OVER by_day AS valid_to
  FROM (
    FROM story_listed_campaigns
    QUALIFY [name, status, objective] IS DISTINCT FROM
      lag([name, status, objective]) OVER (PARTITION BY campaign_id ORDER BY day))
  WINDOW by_day AS (PARTITION BY campaign_id ORDER BY day)
)
SELECT *, (
  SELECT max(day) FROM story_listed_campaigns l
  WHERE l.campaign_id = v.campaign_id AND (day < valid_to OR valid_to IS NULL)) AS last_seen
FROM versions v
