WITH documents AS MATERIALIZED (
    SELECT DISTINCT payload_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM feed_payloads
), labelled AS (
    SELECT *, body ->> '$.yearMonth' AS label FROM documents
)
SELECT payload_id, fetched_at,
       CASE WHEN regexp_full_match(label, '[0-9]{4}-(0[1-9]|1[0-2])') AND label >= '0001'
            THEN TRY_CAST(label || '-01' AS DATE) END AS month,
       CASE WHEN json_type(body, '$.records') = 'ARRAY'
            THEN json_array_length(body, '$.records')::INTEGER END AS element_count,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN month IS NULL THEN 'bad_month'
            WHEN element_count IS NULL THEN 'no_records' END AS problem
FROM labelled
