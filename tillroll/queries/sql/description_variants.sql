-- DuckDB measures edit distance in bytes, so each pair is first respelled in an alphabet of single bytes.
WITH variants AS (
    SELECT
        stockcode,
        description,
        count(*) AS line_count,
        min(line_id) AS first_line_id,
        first(description) OVER (PARTITION BY stockcode ORDER BY first_line_id) AS chosen,
        row_number() OVER (PARTITION BY stockcode ORDER BY line_count DESC, first_line_id) = 1 AS is_most_frequent
    FROM invoice_lines
    WHERE stockcode IS NOT NULL AND description IS NOT NULL
    GROUP BY stockcode, description
    QUALIFY count(*) OVER (PARTITION BY stockcode) > 1
),
spelled AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(description || chosen, '(?s).')), '') AS letters,
        array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes
    FROM variants
)
SELECT stockcode, description, line_count, first_line_id, description = chosen AS is_chosen, is_most_frequent,
    if(is_chosen, 0, levenshtein(translate(description, letters, bytes), translate(chosen, letters, bytes)))::INTEGER
        AS edit_distance
FROM spelled
