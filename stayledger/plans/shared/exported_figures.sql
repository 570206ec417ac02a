-- The fact rows in a close's two exports that have a key, each with its table's control figure.
WITH closed AS {{monthly_close}}
FROM (
    SELECT 'bookings' AS table_name, property_id, month, gross_revenue AS figure FROM closed
    UNION ALL SELECT 'financials', property_id, month, net_revenue FROM closed
    UNION ALL SELECT 'feedbacks', property_id, month, avg_rating FROM {{current_feedbacks}}
)
WHERE property_id <> ''
