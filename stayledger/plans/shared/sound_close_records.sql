SELECT * FROM {{close_records}} WHERE file_id IN (SELECT file_id FROM {{file_verdicts}} WHERE verdict = 'ok')
