WITH known AS (
    SELECT property_id FROM rental_properties UNION SELECT property_id FROM {{sound_close_records}}
), offending AS (
    SELECT file_id FROM {{feedback_records}} ANTI JOIN known USING (property_id)
), counts AS (
    SELECT file_id, count(*) AS record_count FROM export_lines WHERE line_no <> 1 AND line_text <> '' GROUP BY file_id
)
SELECT file_id,
       CASE WHEN verdict = 'ok' AND file_id IN (FROM offending) THEN 'unknown_property' ELSE verdict END AS verdict,
       coalesce(record_count, 0) AS record_count
FROM {{file_verdicts}}
LEFT JOIN counts USING (file_id)
