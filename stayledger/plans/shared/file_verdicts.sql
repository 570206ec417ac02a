-- Each file's verdict on its own name and content.
WITH faults AS (
    SELECT file_id, bool_or(is_broken) AS broken, bool_or(property_id IS NULL OR month IS NULL) AS keyless,
           count(*) > count(DISTINCT (property_id, month)) AS repeated
    FROM {{export_records}}
    GROUP BY file_id
)
SELECT f.file_id,
       CASE WHEN e.dataset IS NULL THEN 'ignored'
            WHEN NOT coalesce(list_has_all(h.cells, CASE e.dataset
                WHEN 'feedbacks' THEN ['property_id', 'month']
                ELSE ['property_id', 'owner_name', 'city', 'state', 'region', 'status', 'month'] END), false)
                THEN 'bad_header'
            WHEN broken THEN 'broken_record'
            WHEN keyless THEN 'bad_key'
            WHEN repeated THEN 'repeated_key'
            ELSE 'ok' END AS verdict
FROM export_files f
LEFT JOIN {{named_exports}} e ON e.file_id = f.file_id
LEFT JOIN {{split_lines}} h ON h.file_id = f.file_id AND h.line_no = 1
LEFT JOIN faults ON faults.file_id = f.file_id
