SELECT line_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
FROM silver
WHERE customerid = (
    SELECT customerid FROM invoice_lines WHERE customerid IS NOT NULL AND quantity IS NOT NULL
    ORDER BY quantity DESC, line_id LIMIT 1
)
