SELECT
    count(*) FILTER (b.description IS NULL AND s.description IS NOT NULL) AS recovered,
    count(*) FILTER (s.description IS NULL) AS still_missing,
    count(DISTINCT b.description) - count(DISTINCT s.description) AS corrected,
    count(*) FILTER (b.description <> s.description) AS overwritten
FROM invoice_lines b JOIN silver s USING (line_id)
