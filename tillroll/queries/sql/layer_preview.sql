SELECT *, count(*) OVER () AS total_registros FROM invoice_lines ORDER BY line_id LIMIT 5
