WITH reported AS (
    SELECT property_id, month, status FROM {{current_bookings}} JOIN rental_properties USING (property_id)
), expected AS (
    SELECT property_id, unnest(generate_series(
        min(month), CASE WHEN status = 'active' THEN (SELECT max(month) FROM reported) ELSE max(month) END,
        INTERVAL 1 MONTH
    ))::DATE AS month
    FROM reported
    GROUP BY property_id, status
)
SELECT e.property_id, e.month, r.month AS last_reported_month
FROM expected e
ASOF JOIN reported r ON r.property_id = e.property_id AND r.month <= e.month
WHERE r.month <> e.month
