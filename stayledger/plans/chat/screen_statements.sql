WITH statements AS (FROM sql_statements)
SELECT statement_id, clean_sql, screening AS verdict FROM {{guarded_statements}}
