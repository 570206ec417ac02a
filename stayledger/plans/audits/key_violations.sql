WITH groups AS (
    SELECT table_name, property_id, month AS month_label, count(*) AS row_count,
           regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001' AS is_valid
    FROM {{all_deliveries}}
    GROUP BY ALL
)
SELECT table_name, property_id, month_label,
       CASE WHEN is_valid THEN TRY_CAST(month_label || '-01' AS DATE) END AS month,
       CASE WHEN property_id IS NULL OR month_label IS NULL THEN 'null_key' WHEN NOT is_valid THEN 'invalid_month'
            WHEN row_count > 1 THEN 'repeated' END AS problem,
       row_count
FROM groups
WHERE problem IS NOT NULL
