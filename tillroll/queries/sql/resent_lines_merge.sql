SELECT line_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, data_ingestao,
    rank() OVER (PARTITION BY invoiceno, stockcode ORDER BY data_ingestao) - 1 AS replaced_lines
FROM invoice_lines
WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL
QUALIFY data_ingestao = max(data_ingestao) OVER (PARTITION BY invoiceno, stockcode)
UNION ALL
SELECT * EXCLUDE (fonte_arquivos), 0 FROM invoice_lines WHERE invoiceno IS NULL OR stockcode IS NULL
