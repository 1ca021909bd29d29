-- A power curve through the retention rates of days 1, 7 and 14, read off at day 30.
-- uses: retention_details
WITH rates AS (
  SELECT media_source, platform, country, age, sum(retained) / nullif(sum(installs), 0) AS rate
  FROM (
    SELECT *, unnest([1, 7, 14, 30]) AS age,
      unnest([retention_day_1, retention_day_7, retention_day_14, retention_day_30]) AS retained
    FROM retention_details)
  WHERE retained IS NOT NULL AND installs IS NOT NULL
  GROUP BY ALL
)
SELECT media_source, platform, country, regr_slope(early, ln(age)) AS decay,
  least(1, exp(regr_intercept(early, ln(age)) + decay * ln(30))) AS projected_rate_30,
  max(rate) FILTER (age = 30) AS observed_rate_30
FROM (SELECT *, ln(CASE WHEN age < 30 AND rate > 0 THEN rate END) AS early FROM rates)
GROUP BY media_source, platform, country
HAVING count(early) = 3
