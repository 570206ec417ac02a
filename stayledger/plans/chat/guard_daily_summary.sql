WITH statements AS (
    SELECT DISTINCT completion_id, asked_at, user_id, sql_text
    FROM completions JOIN {{extract_completion_sql}} USING (completion_id)
), counts AS (
    SELECT asked_at::DATE AS day, CASE WHEN sql_text IS NULL THEN 'no_sql' ELSE verdict END AS verdict,
           count(*) AS requests, count(DISTINCT user_id) AS users
    FROM {{guarded_statements}}
    GROUP BY 1, 2
)
SELECT *, round(requests * 100000 // sum(requests) OVER (PARTITION BY day) * 0.001, 2)::DECIMAL(18, 2) AS share_pct
FROM counts
