SELECT 'bookings' AS table_name, id, property_id, month, created_at FROM bookings
UNION ALL SELECT 'financials', id, property_id, month, created_at FROM financials
UNION ALL SELECT 'feedbacks', id, property_id, month, created_at FROM feedbacks
