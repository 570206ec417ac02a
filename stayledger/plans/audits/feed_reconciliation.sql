WITH fed AS {{stream_feed_upsert}}, delivered AS (
    SELECT * FROM {{current_bookings}} WHERE month IN (SELECT month FROM fed)
)
SELECT property_id, month,
       CASE WHEN id IS NULL THEN 'feed_only' WHEN payload_id IS NULL THEN 'delivery_only' ELSE 'differs' END AS outcome,
       f.num_reservations AS feed_num_reservations, d.num_reservations AS delivery_num_reservations,
       f.occupied_days AS feed_occupied_days, d.occupied_days AS delivery_occupied_days,
       f.gross_revenue AS feed_gross_revenue, d.gross_revenue AS delivery_gross_revenue
FROM fed f
FULL JOIN delivered d USING (property_id, month)
WHERE outcome <> 'differs'
   OR (f.num_reservations, f.occupied_days, f.gross_revenue)
      IS DISTINCT FROM (d.num_reservations, d.occupied_days, d.gross_revenue)
