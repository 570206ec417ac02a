-- Per key the newest record of the feedback files that pass every check.
SELECT *
FROM {{feedback_records}}
WHERE file_id IN (SELECT file_id FROM {{validate_export_files}} WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY modified_at DESC, file_id DESC) = 1
