SELECT p.property_id, p.owner_name, p.city, p.state, p.region, c.month, num_reservations, occupied_days, gross_revenue,
       platform_fee_pct, extra_cost, net_revenue, margin_pct, avg_rating, complaint_categories, summary_ai
FROM rental_properties p
LEFT JOIN {{monthly_close}} c ON c.property_id = p.property_id
LEFT JOIN {{current_feedbacks}} v ON v.property_id = c.property_id AND v.month = c.month
