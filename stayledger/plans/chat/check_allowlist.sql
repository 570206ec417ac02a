WITH statements AS (FROM sql_statements)
SELECT statement_id, verdict, offender FROM {{guarded_statements}}
