-- Every record of an export. cell maps header names to text, number to the text of number cells only.
WITH lines AS {{split_lines}}, records AS (
    SELECT f.file_id, f.modified_at, f.dataset, r.line_no, h.cells AS header, r.cells,
           coalesce(len(r.cells) <> len(h.cells), true) AS is_broken
    FROM {{named_exports}} f
    JOIN lines r ON r.file_id = f.file_id AND r.line_no <> 1 AND r.line_text <> ''
    LEFT JOIN lines h ON h.file_id = f.file_id AND h.line_no = 1
), bound AS (
    SELECT * EXCLUDE (cells),
           CASE WHEN NOT is_broken THEN map_from_entries(list_transform(
               list_distinct(header), lambda name: {key: name, value: nullif(cells[list_position(header, name)], '')}
           )) END AS cell
    FROM records
)
SELECT *, cell['property_id'] AS property_id,
       CASE WHEN regexp_full_match(cell['month'], '[0-9]{4}-(0[1-9]|1[0-2])') AND cell['month'] >= '0001'
            THEN TRY_CAST(cell['month'] || '-01' AS DATE) END AS month,
       map_from_entries(list_filter(map_entries(cell), lambda e: regexp_full_match(e.value, '-?\d+(\.\d+)?'))) AS number
FROM bound
