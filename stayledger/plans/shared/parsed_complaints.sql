-- Each distinct text of the surrounding relation complaint_texts that is not malformed, as entries and in normal form.
WITH quoted AS (
    SELECT text,
           CASE WHEN trim(text, ' ') = '' THEN '{}'
                ELSE regexp_replace(text, '([{,]\s*)''([^''"]*)''(\s*:)', '\1"\2"\3', 'g') END AS json_text
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM complaint_texts)
), objects AS MATERIALIZED (
    SELECT text, json_text::JSON AS object
    FROM quoted
    WHERE json_valid(json_text)
      AND regexp_full_match(json_text,
                            '\s*\{\s*("([^"\\]|\\.)*"\s*:\s*-?\d+\s*(,\s*"([^"\\]|\\.)*"\s*:\s*-?\d+\s*)*)?\}\s*')
), unique_names AS MATERIALIZED (
    SELECT * FROM objects WHERE len(json_keys(object)) = len(list_distinct(json_keys(object)))
), listed AS (
    SELECT text, list_sort(map_entries(object::MAP(VARCHAR, DOUBLE))) AS entries FROM unique_names
)
SELECT text, entries::STRUCT(key VARCHAR, value BIGINT)[] AS entries,
       to_json(map_from_entries(entries::STRUCT(key VARCHAR, value BIGINT)[]))::VARCHAR AS normal_form
FROM listed
WHERE len(list_filter(entries, lambda e: e.value NOT BETWEEN -2147483648 AND 2147483647)) = 0
