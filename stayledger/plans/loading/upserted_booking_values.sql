-- The result of upsert_bookings, with a null id where any new one may be chosen.
WITH source AS {{newest_close_records}}, target AS {{current_bookings}}
SELECT property_id, month, id, s.num_reservations, s.occupied_days, s.gross_revenue,
       CASE WHEN id IS NULL THEN TIMESTAMP '2026-04-01 02:00:00' ELSE created_at END AS created_at
FROM source s LEFT JOIN target USING (property_id, month)
UNION ALL BY NAME
SELECT * FROM target ANTI JOIN source USING (property_id, month)
