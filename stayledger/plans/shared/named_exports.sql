SELECT *, split_part(file_name, '_', 1) AS dataset, TRY_CAST(file_name[-11:-5] || '-01' AS DATE) AS file_month
FROM export_files
WHERE regexp_full_match(file_name, '(consolidated|feedbacks)_[0-9]{4}-(0[1-9]|1[0-2])\.csv')
  AND file_name[-11:-8] <> '0000'
