WITH observations AS (
    SELECT * FROM {{sound_close_records}}
    QUALIFY row_number() OVER (PARTITION BY property_id, file_id ORDER BY line_no) = 1
), changes AS (
    SELECT * FROM observations
    QUALIFY (owner_name, city, state, region, status) IS DISTINCT FROM
        lag((owner_name, city, state, region, status)) OVER (PARTITION BY property_id ORDER BY modified_at, file_id)
)
SELECT property_id, row_number() OVER in_order::INTEGER AS version_no, owner_name, city, state, region, status,
       modified_at AS valid_from, lead(modified_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY property_id ORDER BY modified_at, file_id)
