SELECT id, property_id, month, net_revenue,
       round(gross_revenue::DECIMAL(30, 2) * (100 - platform_fee_pct) * 0.01 - extra_cost, 2)::DECIMAL(18, 2)
           AS expected_net,
       (net_revenue - expected_net)::DECIMAL(18, 2) AS difference
FROM financials
WHERE expected_net IS NOT NULL AND net_revenue IS DISTINCT FROM expected_net
