SELECT line_id, first_line_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
FROM silver_copies
WHERE line_id > first_line_id
