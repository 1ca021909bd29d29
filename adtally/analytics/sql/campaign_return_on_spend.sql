-- Unit costs and returns per campaign, ranked by cost within the network.
-- uses: three_network_spend
SELECT *,
  if(af_install = 0, 0, cost::DOUBLE / af_install) AS cost_per_install,
  if(af_day1 = 0, 0, cost::DOUBLE / af_day1) AS cost_per_retained,
  if(cost = 0, 0, revenue::DOUBLE / cost::DOUBLE) AS return_on_spend,
  row_number() OVER ranked AS cost_rank,
  coalesce(sum(cost) OVER ranked / nullif(sum(cost) OVER (PARTITION BY network), 0), 0)
    AS cumulative_share
FROM (
  SELECT network, campaign_id, count(*) AS days, sum(cost)::DECIMAL(29, 6) AS cost,
    sum(af_install)::BIGINT AS af_install, sum(af_day1)::BIGINT AS af_day1,
    sum(revenue)::DECIMAL(29, 6) AS revenue
  FROM three_network_spend GROUP BY ALL
)
WINDOW ranked AS (PARTITION BY network ORDER BY cost DESC, campaign_id)
