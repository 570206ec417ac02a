WITH used AS (
    SELECT city, month, num_reservations, entries
    FROM {{current_feedbacks}}
    JOIN {{current_bookings}} USING (property_id, month)
    JOIN rental_properties USING (property_id)
    WHERE entries IS NOT NULL
), counts AS (
    SELECT city, month, entry.key AS category, sum(entry.value) AS complaints,
           sum(sum(entry.value)) OVER (PARTITION BY city, month) AS all_complaints
    FROM (SELECT city, month, unnest(entries) AS entry FROM used)
    GROUP BY city, month, category
), stays AS (
    SELECT city, month, sum(num_reservations) AS reservations FROM used GROUP BY city, month
)
SELECT c.city, c.month, category, complaints::BIGINT AS complaints,
       CASE WHEN all_complaints > 0 THEN round(complaints * 100000 // all_complaints * 0.001, 2)::DECIMAL(18, 2) END
           AS share_pct,
       CASE WHEN reservations > 0 THEN round(complaints * 100000 // reservations * 0.001, 2)::DECIMAL(18, 2) END
           AS per_100_reservations
FROM counts c
JOIN stays s ON s.city IS NOT DISTINCT FROM c.city AND s.month = c.month
