-- Monthly cost per code and media source.
-- uses: coded_spend_rows
WITH shared AS (
  SELECT account_id FROM (SELECT DISTINCT * FROM account_codes) GROUP BY ALL HAVING count(*) > 1
), months AS (
  SELECT date_trunc('month', stats_day)::DATE AS month, code, media_source,
    count(DISTINCT account_id) AS accounts, count(DISTINCT campaign_id) AS campaigns,
    coalesce(sum(cost), 0)::DECIMAL(29, 6) AS cost,
    coalesce(sum(cost) FILTER (is_retargeting = 'TRUE'), 0)::DECIMAL(29, 6) AS retargeting_cost,
    coalesce(sum(cost) FILTER (account_id IN (FROM shared)), 0)::DECIMAL(29, 6) AS shared_cost
  FROM coded_spend_rows GROUP BY ALL
)
SELECT m.*, p.cost AS previous_cost
FROM months m
LEFT JOIN months p ON p.month = m.month - INTERVAL 1 MONTH
  AND p.code IS NOT DISTINCT FROM m.code AND p.media_source IS NOT DISTINCT FROM m.media_source
