WITH marked AS (
    SELECT * REPLACE (TRY_CAST(month || '-01' AS DATE) AS month),
           (num_reservations, occupied_days, gross_revenue) IS DISTINCT FROM
               lag((num_reservations, occupied_days, gross_revenue)) OVER (PARTITION BY property_id, month ORDER BY id)
               AS is_change
    FROM bookings
    WHERE property_id IS NOT NULL AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY property_id, month ORDER BY id) AS version_no FROM marked
)
SELECT property_id, month, version_no, min(id) AS first_id, first(created_at ORDER BY id) AS first_seen_at,
       count(*) AS row_count, num_reservations, occupied_days, gross_revenue,
       version_no = max(version_no) OVER (PARTITION BY property_id, month) AS is_current
FROM numbered
GROUP BY property_id, month, version_no, num_reservations, occupied_days, gross_revenue
