WITH documents AS MATERIALIZED (
    SELECT DISTINCT completion_id, CASE WHEN json_valid(body) THEN body END AS body FROM completions
)
SELECT completion_id,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(body, '$.choices[0].message.content') = 'VARCHAR' THEN 'ok'
            ELSE 'no_content' END AS outcome,
       CASE WHEN outcome = 'ok' THEN
           regexp_replace(body ->> '$.choices[0].message.content', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
       END AS sql_text
FROM documents
