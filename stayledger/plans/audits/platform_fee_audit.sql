SELECT property_id, month, city, platform_fee_pct,
       (CASE city WHEN 'São Paulo' THEN 15 WHEN 'Rio de Janeiro' THEN 12 ELSE 18 END)::DECIMAL(18, 2)
           AS expected_fee_pct,
       round(gross_revenue::DECIMAL(30, 2) * (platform_fee_pct - expected_fee_pct) * 0.01, 2)::DECIMAL(18, 2)
           AS overcharge
FROM {{current_financials}}
JOIN rental_properties USING (property_id)
WHERE platform_fee_pct IS DISTINCT FROM expected_fee_pct
