-- The guard's findings for each row of the surrounding relation statements.
WITH cleaned AS (
    SELECT *, replace(regexp_replace(sql_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ';', '') AS clean_sql
    FROM statements
), pieces AS (
    SELECT *,
           CASE WHEN NOT coalesce(starts_with(upper(clean_sql), 'SELECT'), false) THEN 'not_select'
                WHEN regexp_matches(upper(clean_sql), 'DROP|DELETE|INSERT|UPDATE|ALTER|CREATE') THEN 'forbidden_word'
                WHEN regexp_matches(clean_sql, '--|/\*') THEN 'comment'
                ELSE 'ok' END AS screening,
           list_distinct(regexp_extract_all(clean_sql, '(?i)FROM[\s\v\x85\pZ]+([\pL\pN_.]+)', 1)
                      || regexp_extract_all(clean_sql, '(?i)JOIN[\s\v\x85\pZ]+([\pL\pN_.]+)', 1)) AS table_names,
           list_transform(
               string_split(regexp_extract(clean_sql, '(?is)SELECT[\s\v\x85\pZ]+(.*?)[\s\v\x85\pZ]+FROM', 1), ','),
               lambda piece: piece.regexp_replace('^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                                  .regexp_replace('(?i)[\s\v\x85\pZ]+AS[\s\v\x85\pZ]+[\pL\pN_]+', '', 'g')
                                  .regexp_replace('(?s)^.*\.', '')
                                  .regexp_replace('^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
           ) AS pieces
    FROM cleaned
), names AS (
    SELECT * EXCLUDE (pieces), list_filter(list_distinct(pieces), lambda name: name <> '') AS column_names FROM pieces
), offenders AS (
    SELECT names.*,
           list_min(list_filter(table_names, lambda name: lower(split_part(name, '.', -1)) <> 'monthly_consolidated'))
               AS bad_table,
           list_min(list_filter(column_names, lambda name: NOT list_contains(allowed.names, name))) AS bad_column
    FROM names, (SELECT list(name) AS names FROM {{view_columns}}) allowed
)
SELECT *,
       CASE WHEN screening <> 'ok' THEN screening WHEN bad_table IS NOT NULL THEN 'table'
            WHEN bad_column IS NOT NULL THEN 'column' ELSE 'ok' END AS verdict,
       CASE WHEN screening = 'ok' THEN coalesce(bad_table, bad_column) END AS offender
FROM offenders
