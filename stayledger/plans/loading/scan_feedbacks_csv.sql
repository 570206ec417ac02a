SELECT * EXCLUDE (modified_at) FROM {{feedback_records}}
