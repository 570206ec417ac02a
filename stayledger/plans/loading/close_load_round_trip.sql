SELECT property_id, nullif(owner_name, '') AS owner_name, nullif(city, '') AS city, nullif(state, '') AS state,
       nullif(region, '') AS region, month, coalesce(num_reservations, 0) AS num_reservations,
       coalesce(occupied_days, 0) AS occupied_days, gross_revenue, platform_fee_pct, extra_cost, net_revenue,
       margin_pct, avg_rating,
       CASE WHEN v.id IS NOT NULL THEN coalesce(complaint_categories, '{}') END AS complaint_categories,
       NULL::VARCHAR AS summary_ai
FROM {{monthly_close}}
LEFT JOIN {{current_feedbacks}} v USING (property_id, month)
WHERE property_id <> ''
