SELECT CASE grouping(month, region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'all' END
           AS group_level,
       month, region, city, count(*) AS row_count, coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS total_gross,
       coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS total_net,
       round((sum(occupancy_pct) * 1000)::HUGEINT // nullif(count(occupancy_pct), 0) * 0.001, 2)::DECIMAL(18, 2)
           AS mean_occupancy_pct
FROM {{monthly_close}}
GROUP BY ROLLUP (month, region, city)
HAVING count(*) > 0
