SELECT property_id, month, num_reservations, coalesce(num_reservations > 0, false) AS is_active,
       CASE WHEN num_reservations > 0 THEN gross_revenue ELSE 0 END AS gross_revenue, extra_cost,
       CASE WHEN num_reservations > 0 THEN avg_rating END AS avg_rating, complaint_categories
FROM {{monthly_close}}
LEFT JOIN {{current_feedbacks}} USING (property_id, month)
