SELECT folder, dataset, file_month, file_id, file_month <> DATE '2025-12-01' AS is_fallback
FROM {{named_exports}}
QUALIFY row_number() OVER (
    PARTITION BY folder, dataset ORDER BY is_fallback, file_month DESC, modified_at DESC, file_id DESC
) = 1
