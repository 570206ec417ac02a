SELECT table_name, id, property_id, month
FROM {{all_deliveries}} ANTI JOIN rental_properties USING (property_id)
WHERE property_id IS NOT NULL
