WITH bad_headers AS (
    SELECT file_id FROM {{file_verdicts}} WHERE verdict = 'bad_header'
)
SELECT file_id, line_no,
       CASE WHEN is_broken THEN 'broken_record'
            WHEN property_id IS NULL OR month IS NULL THEN 'bad_key'
            WHEN row_number() OVER (PARTITION BY file_id, property_id, month ORDER BY line_no) > 1 THEN 'repeated_key'
       END AS problem
FROM {{export_records}}
ANTI JOIN bad_headers USING (file_id)
QUALIFY problem IS NOT NULL
UNION ALL SELECT file_id, 1, 'bad_header' FROM bad_headers
