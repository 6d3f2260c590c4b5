SELECT line_id, invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
FROM silver
WHERE quantity > 5000
