SELECT property_id, month, gross_revenue,
       (CASE city WHEN 'São Paulo' THEN 15 WHEN 'Rio de Janeiro' THEN 12 ELSE 18 END)::DECIMAL(18, 2)
           AS platform_fee_pct,
       round(gross_revenue::DECIMAL(30, 2) * (100 - platform_fee_pct) * 0.01, 2)::DECIMAL(18, 2) AS net_revenue,
       CASE WHEN gross_revenue > 0 THEN
           round((net_revenue * 100)::HUGEINT * 100000 // (gross_revenue * 100)::HUGEINT * 0.001, 2)::DECIMAL(18, 2)
       END AS margin_pct
FROM {{current_bookings}}
JOIN rental_properties USING (property_id)
ANTI JOIN {{current_financials}} USING (property_id, month)
