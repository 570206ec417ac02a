WITH bookings AS (
    SELECT * REPLACE (strftime(month, '%Y-%m') AS month),
           row_number() OVER (ORDER BY fetched_at, payload_id, record_no) AS id
    FROM {{ingest_booking_feed}}
)
SELECT month, property_id, owner_name, num_reservations, occupancy_pct, gross_revenue, net_revenue, margin_pct
FROM {{monthly_close}}
WHERE region = 'Nordeste' AND margin_pct < 0
