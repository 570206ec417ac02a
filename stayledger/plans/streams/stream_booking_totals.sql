SELECT month, (SELECT count(property_id) FROM bookings d WHERE d.month = strftime(c.month, '%Y-%m')) AS deliveries,
       count(*) AS property_count, coalesce(sum(num_reservations), 0)::BIGINT AS reservations,
       coalesce(sum(occupied_days), 0)::BIGINT AS occupied_days,
       coalesce(sum(gross_revenue), 0)::DECIMAL(28, 2) AS booked_gross
FROM {{current_bookings}} c
GROUP BY month
