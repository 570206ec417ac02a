SELECT date_trunc('hour', submitted_at) AS hour_start, count(*) AS statements,
       count(*) FILTER (verdict = 'not_select') AS not_select,
       count(*) FILTER (verdict = 'forbidden_word') AS forbidden_word,
       count(*) FILTER (verdict = 'comment') AS commented, count(*) FILTER (verdict = 'ok') AS passed
FROM sql_statements JOIN {{screen_statements}} USING (statement_id)
GROUP BY hour_start
