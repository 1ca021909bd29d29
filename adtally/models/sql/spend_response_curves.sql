-- A least-squares line through each campaign's logarithms of daily cost and installs.
-- uses: three_network_spend
SELECT network, campaign_id, count(*) AS days, avg(cost::DOUBLE) AS mean_cost,
  regr_slope(ln(af_install), ln(cost)) AS elasticity,
  exp(regr_intercept(ln(af_install), ln(cost))) AS base_installs
FROM three_network_spend
WHERE cost > 0 AND af_install > 0
GROUP BY ALL
HAVING days >= 7 AND count(DISTINCT cost) > 1
