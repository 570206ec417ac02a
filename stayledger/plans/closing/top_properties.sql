SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY gross_revenue DESC NULLS LAST, property_id)::INTEGER AS place,
       property_id, owner_name, gross_revenue, margin_pct
FROM {{monthly_close}}
QUALIFY place <= 5
