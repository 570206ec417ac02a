-- The delivered row with the highest id per property and valid month.
SELECT * REPLACE (TRY_CAST(month || '-01' AS DATE) AS month)
FROM bookings
WHERE property_id IS NOT NULL AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY id DESC) = 1
