WITH months AS (
    SELECT owner_name, month, count(*) AS property_count,
           coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS total_gross,
           coalesce(sum(round(gross_revenue::DECIMAL(30, 2) * platform_fee_pct * 0.01, 2)), 0)::DECIMAL(28, 2)
               AS total_fees,
           coalesce(sum(extra_cost), 0)::DECIMAL(28, 2) AS total_extra_cost,
           coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS total_net,
           first(property_id ORDER BY gross_revenue DESC NULLS LAST, property_id) AS best_property_id
    FROM {{monthly_close}}
    GROUP BY owner_name, month
)
SELECT * EXCLUDE (best_property_id),
       sum(total_net) OVER (PARTITION BY owner_name, year(month) ORDER BY month)::DECIMAL(28, 2) AS year_to_date_net,
       best_property_id
FROM months
