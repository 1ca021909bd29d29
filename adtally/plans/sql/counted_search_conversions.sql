-- Conversions that count as installs, once per matching lookup row.
-- uses: search_conversions_load
SELECT stats_day, campaign_id, sum(conversions)::DECIMAL(18, 2) AS conversions
FROM search_conversions_load c
JOIN conversion_types t ON lower(c.conversion_name) = lower(t.conversion_name) AND t.is_cal = 1
GROUP BY ALL
