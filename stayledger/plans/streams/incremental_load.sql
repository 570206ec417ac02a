WITH exported AS {{newest_close_records}}, voiced AS {{accepted_feedback_records}}, figures AS (
    SELECT property_id, month, num_reservations, gross_revenue, net_revenue FROM exported
    UNION ALL
    SELECT property_id, month, num_reservations, gross_booking_revenue, net_revenue
    FROM {{monthly_close}} ANTI JOIN exported USING (property_id, month)
), ratings AS (
    SELECT property_id, month, avg_rating FROM voiced
    UNION ALL
    SELECT property_id, month, avg_rating
    FROM {{current_feedbacks}} SEMI JOIN rental_properties USING (property_id)
    ANTI JOIN voiced USING (property_id, month)
)
SELECT property_id, month, owner_name, status, num_reservations, gross_revenue, net_revenue, avg_rating
FROM figures JOIN {{upsert_properties}} USING (property_id) LEFT JOIN ratings USING (property_id, month)
