WITH statements AS (FROM sql_statements), guarded AS {{guarded_statements}}
SELECT statement_id, 'table' AS kind, unnest(table_names) AS name FROM guarded
UNION ALL SELECT statement_id, 'column', unnest(column_names) FROM guarded
