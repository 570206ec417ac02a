SELECT * EXCLUDE (modified_at, header) FROM {{close_records}}
