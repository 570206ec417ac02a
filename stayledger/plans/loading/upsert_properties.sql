WITH source AS (
    SELECT property_id, owner_name, city, state, region, status
    FROM {{sound_close_records}}
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY modified_at DESC, file_id DESC, line_no) = 1
)
SELECT s.*, CASE WHEN t.property_id IS NULL THEN TIMESTAMP '2026-04-01 02:00:00' ELSE t.created_at END AS created_at
FROM source s LEFT JOIN rental_properties t ON t.property_id = s.property_id
UNION ALL BY NAME
SELECT * FROM rental_properties ANTI JOIN source USING (property_id)
