-- Every line as a list of unquoted cells, null if its quoting is invalid.
SELECT file_id, line_no, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN list_transform(regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),'),
                                lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-3], '""', '"')
                                                  ELSE left(cell, -1) END)
       END AS cells
FROM export_lines
