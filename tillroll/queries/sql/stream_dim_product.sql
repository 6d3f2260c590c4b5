SELECT stockcode, arg_min(description, line_id) AS productdescription,
    min(line_id) FILTER (description IS NOT NULL) AS description_line_id, min(line_id) AS first_line_id,
    count(*) AS line_count
FROM invoice_lines
WHERE stockcode IS NOT NULL
GROUP BY stockcode
