WITH statements AS (FROM sql_statements), allowed AS {{view_columns}}, asked AS (
    SELECT unnest(column_names) AS name, verdict, user_id, submitted_at
    FROM {{guarded_statements}}
    WHERE verdict IN ('ok', 'column')
)
SELECT name, name IN (FROM allowed) AS is_allowed, count(verdict) AS statements,
       count(*) FILTER (verdict = 'column') AS refused_statements, count(DISTINCT user_id) AS users,
       max(submitted_at) AS last_asked_at
FROM (FROM asked UNION ALL BY NAME FROM allowed)
GROUP BY name
