SELECT file_name, line_no, verdict AS reason, text
FROM export_lines
WHERE verdict IN ('bad_shape', 'bad_number')
