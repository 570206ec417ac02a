SELECT *
FROM {{loadable_close_records}}
QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY modified_at DESC, file_id DESC) = 1
