-- The delivered row with the highest id per property and valid month, with its complaints in normal form.
WITH latest AS (
    SELECT * REPLACE (TRY_CAST(month || '-01' AS DATE) AS month)
    FROM feedbacks
    WHERE property_id IS NOT NULL AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
    QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY id DESC) = 1
), complaint_texts AS (
    SELECT complaint_categories AS text FROM latest
)
SELECT latest.* REPLACE (c.normal_form AS complaint_categories), c.entries
FROM latest
LEFT JOIN {{parsed_complaints}} c ON c.text = coalesce(latest.complaint_categories, '')
