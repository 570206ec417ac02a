SELECT property_id, month, num_reservations, occupied_days, gross_revenue, payload_id, fetched_at
FROM {{ingest_booking_feed}}
QUALIFY row_number() OVER (
    PARTITION BY property_id, month ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
) = 1
