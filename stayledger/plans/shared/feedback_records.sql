WITH records AS (
    SELECT *, coalesce(cell['complaint_categories'], '') AS text FROM {{export_records}} WHERE dataset = 'feedbacks'
), complaint_texts AS (
    SELECT text FROM records
)
SELECT file_id, modified_at, line_no, is_broken, property_id, month,
       TRY_CAST(number['avg_rating'] AS DECIMAL(18, 2)) AS avg_rating,
       CASE WHEN NOT is_broken THEN normal_form END AS complaint_categories, cell['summary_ai'] AS summary_ai
FROM records
LEFT JOIN {{parsed_complaints}} USING (text)
