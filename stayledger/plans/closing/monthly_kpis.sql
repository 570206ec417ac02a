SELECT month, count(*) AS property_count, coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS total_gross,
       coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS total_net,
       round((sum(occupancy_pct) * 1000)::HUGEINT // nullif(count(occupancy_pct), 0) * 0.001, 2)::DECIMAL(18, 2)
           AS mean_occupancy_pct
FROM {{monthly_close}}
GROUP BY month
