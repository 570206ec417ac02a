-- The result of upsert_feedbacks, with a null id where any new one may be chosen.
WITH source AS (
    SELECT *
    FROM {{feedback_records}}
    WHERE file_id IN (SELECT file_id FROM {{file_verdicts}} WHERE verdict = 'ok')
    QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY modified_at DESC, file_id DESC) = 1
), target AS {{current_feedbacks}}
SELECT property_id, month, id, s.avg_rating, s.complaint_categories, s.summary_ai,
       CASE WHEN id IS NULL THEN TIMESTAMP '2026-04-01 02:00:00' ELSE created_at END AS created_at
FROM source s LEFT JOIN target USING (property_id, month)
UNION ALL BY NAME
SELECT * EXCLUDE (entries) FROM target ANTI JOIN source USING (property_id, month)
